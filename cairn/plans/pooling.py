"""How many rides could have shared a taxi: trips between the same zones that start close together.

Sorted by pickup, trips no further apart than the limit form a chain. Neighbours in a chain can
always share, and trips of different chains never can, so a chain of n trips gives n // 2 pairs and
no pairing gives more.

Chains are first found inside each hour, then joined across hours. So a window sees one hour of a
zone pair, or its few chains an hour, but never all trips between two busy zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.timecols import epoch_micros
from cairn.plans.schema import TRIP_SOURCE_COLUMNS
from cairn.plans.silver import is_valid

PAIR = ["PULocationID", "DOLocationID"]
HOUR = 3_600_000_000


def _chains(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Joins rows (``first`` to ``last``, ``n`` trips) that follow each other within ``limit`` microseconds."""
    window = Window.partitionBy(*keys).orderBy("first")
    apart: Column = F.col("first") - F.lag("last").over(window) > limit
    numbered = rows.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("chain", F.sum("apart").over(window))
    return numbered.groupBy(*keys, "chain").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("chain")


def ride_pooling_potential(bronze: DataFrame, limit_seconds: int = 300) -> DataFrame:
    """Per pickup and dropoff zone: trips, and the most separate pairs of them that start within the limit.

    Counts valid trips with both zones known. A trip delivered in several files is one trip. A pair of
    zones where no trips can share has 0 pairs; no trips give no rows.
    """
    valid = is_valid(*[F.col(c) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount")])
    known = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    trips = bronze.where(valid & known).select(*TRIP_SOURCE_COLUMNS).distinct()
    at = epoch_micros(F.col("tpep_pickup_datetime"))
    instants = trips.groupBy(*PAIR, at.alias("first")).agg(F.count("*").alias("n"))
    hour = F.col("first") - F.pmod("first", F.lit(HOUR))
    in_hours = _chains(instants.withColumn("last", F.col("first")).withColumn("hour", hour), [*PAIR, "hour"], limit_seconds * 1_000_000)
    chains = _chains(in_hours.drop("hour"), PAIR, limit_seconds * 1_000_000)
    return chains.groupBy(*PAIR).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).cast("long").alias("pooled_pairs"))
