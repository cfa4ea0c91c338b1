"""Gold: monthly origin/destination metrics of valid trips, keyed by zone names.

Trips are first added up to one row per file, month and pair of zone ids. These sums are the state
that gold and the quality counts are made from: they are exact, can be stored and merged, and a file
can be added to or taken from them without its neighbours' trips. Only this small table meets the
lookup, in both roles, and is then added up by zone names. Because every measure is a sum or a
count, a trip matching k pickup rows and m dropoff rows counts k x m times, exactly as a row-level
join would have it, while the trip rows themselves never cross a join or a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.fingerprint import fingerprint
from cairn.functions.money import merge_parts, parts_mean, parts_total, sum_parts
from cairn.operators.lookups import join_role
from cairn.plans.schema import GOLD_COLUMNS

PAIR_KEYS = ["pickup_month", "pulocationid", "dolocationid"]
GROUP_KEYS = ["month", "pickup_zone", "dropoff_zone"]


def trip_sums(silver: DataFrame) -> DataFrame:
    """Sums of silver trips per file (if ``source_file`` is there), month, pickup id and dropoff id.

    ``trips``, ``revenue`` and ``distance`` are those of valid trips; the other counts are rows
    that break a quality rule, valid or not.
    """
    valid = F.col("is_valid_record")
    negative = (F.col("trip_distance") < 0) | (F.col("total_amount") < 0)
    keys = [c for c in ["source_file"] if c in silver.columns] + PAIR_KEYS
    return silver.groupBy(*keys).agg(
        F.count_if(valid).alias("trips"),
        sum_parts(F.when(valid, F.col("total_amount"))).alias("revenue"),
        sum_parts(F.when(valid, F.col("trip_distance"))).alias("distance"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("invalid_time"),
        F.count_if(negative).alias("negative_values"),
        F.count_if(~valid).alias("invalid"),
    )


def gold_record_id() -> F.Column:
    """Fingerprint of month, pickup zone and dropoff zone: no measures, so it is stable."""
    return fingerprint(
        [
            (F.col("month"), T.TimestampNTZType()),
            (F.col("pickup_zone"), T.StringType()),
            (F.col("dropoff_zone"), T.StringType()),
        ]
    )


def _merged(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(F.sum("trips").alias("trips"), merge_parts(F.col("revenue")).alias("revenue"), merge_parts(F.col("distance")).alias("distance"))


def _by_zone_name(sums: DataFrame, lookup: DataFrame, *keep: str) -> DataFrame:
    """Sums of valid trips per gold group and ``keep``, with the group's gold_record_id."""
    zones = lookup.select("locationid", "zone")
    pairs = _merged(sums.where(F.col("trips") > 0), *PAIR_KEYS, *keep)
    named = join_role(pairs, zones, "pulocationid", "locationid", {"zone": "pickup_zone"})
    named = join_role(named, zones, "dolocationid", "locationid", {"zone": "dropoff_zone"})
    return _merged(named.withColumnRenamed("pickup_month", "month"), *GROUP_KEYS, *keep).withColumn("gold_record_id", gold_record_id())


def gold_from_sums(sums: DataFrame, lookup: DataFrame) -> DataFrame:
    """Gold rows from the sums of any set of files and the silver lookup."""
    return _figures(_by_zone_name(sums, lookup)).select(*GOLD_COLUMNS)


def _figures(groups: DataFrame, *keep: str) -> DataFrame:
    return groups.select(
        "gold_record_id",
        *GROUP_KEYS,
        F.col("trips").cast("long").alias("trip_count"),
        parts_total(F.col("revenue")).alias("total_revenue"),
        parts_mean(F.col("distance")).alias("avg_distance"),
        *keep,
    )


def gold_versions(sums: DataFrame, lookup: DataFrame) -> DataFrame:
    """Gold rows of every version, from sums that each have the version ``at`` which first counts them.

    A group has a row for each version that adds trips to it, with the figures of all its trips up
    to then; they hold until its next row.
    """
    so_far = Window.partitionBy(*GROUP_KEYS).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = _by_zone_name(sums, lookup, "at")
    totals = {"trips": F.sum("trips").over(so_far), **{c: merge_parts(F.col(c), so_far) for c in ("revenue", "distance")}}
    return _figures(added.select("gold_record_id", *GROUP_KEYS, "at", *[c.alias(n) for n, c in totals.items()]), "at")


def file_contributions(sums: DataFrame, lookup: DataFrame) -> DataFrame:
    """What each file adds to each gold group; added up over files they give gold's figures."""
    return _by_zone_name(sums, lookup, "source_file").select(
        "gold_record_id",
        *GROUP_KEYS,
        "source_file",
        F.col("trips").cast("long").alias("trips"),
        parts_total(F.col("revenue")).alias("revenue"),
        parts_total(F.col("distance")).alias("distance"),
        F.col("distance.n").alias("distance_trips"),
    )


def gold_metrics(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Gold rows from silver trips (valid or not) and the silver lookup."""
    return gold_from_sums(trip_sums(silver), lookup)


def gold_preview(gold: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` gold rows by month, pickup zone, dropoff zone; NULL zones first."""
    return gold.orderBy(
        F.col("month").asc_nulls_first(),
        F.col("pickup_zone").asc_nulls_first(),
        F.col("dropoff_zone").asc_nulls_first(),
    ).limit(n)
