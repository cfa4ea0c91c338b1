"""Every published version of gold, kept so that any figure can be seen as it stood at a past time.

A version is stored as what it changed: new and restated groups with their new figures, and groups
that are gone. Earlier versions are never written again. A version counts once it is complete, so a
stopped run leaves the one before it readable, and publishing the same version again does nothing.
Versions that are due together are worked out and stored together, as one entry of the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.plans.increments import MEASURES
from cairn.plans.schema import GOLD_COLUMNS, GOLD_REVISION_SCHEMA
from cairn.sources.stored import append_entry, log_entries, read_log

GROUP = [c for c in GOLD_COLUMNS if c not in MEASURES]


def publish(gold: DataFrame, table: str, at: int) -> bool:
    """Publish ``gold`` as the version of the instant ``at`` (in microseconds since 1970, UTC).

    Returns whether it was new. Versions are published in the order of their times.
    """
    return bool(publish_versions(gold.withColumn("at", F.lit(at).cast("long")), table, [at]))


def publish_versions(gold: DataFrame, table: str, times: list[int]) -> list[int]:
    """Publish the versions of all ``times`` at once; return those that were new.

    A row of ``gold`` holds from its ``at``, which is one of ``times``, until the group's next row.
    """
    spark = gold.sparkSession
    published = published_times(spark, table)
    new = sorted(set(times) - published)
    if not new:
        return []
    first = new[0]
    if published and first < max(published):
        raise ValueError(f"a version later than {first} is published already")
    by_time = Window.partitionBy("gold_record_id").orderBy("at")
    if first > min(times):
        # Of what was published before, the first new version has each group's latest row.
        following = gold.withColumn("_next", F.lead("at").over(by_time))
        gold = following.where(F.col("_next").isNull() | (F.col("_next") > first)).withColumn("at", F.greatest("at", F.lit(first)))
    known = _log(spark, table).groupBy("gold_record_id").agg(F.max_by(F.struct(*GROUP[1:], *MEASURES, "removed"), "at").alias("known"))
    now = gold.select("gold_record_id", "at", F.struct(*GROUP[1:], *MEASURES, F.lit(False).alias("removed")).alias("now"))
    now = now.withColumn("before", F.lag("now").over(by_time))
    # The first version is compared with the last one in the log, and each later one with the one before it.
    both = now.join(known.where("not known.removed").withColumn("at", F.lit(first)), ["gold_record_id", "at"], "full_outer")
    both = both.withColumn("was", F.coalesce("known", "before"))
    same = F.lit(True)
    for m in MEASURES:
        same &= F.col(f"now.{m}").eqNullSafe(F.col(f"was.{m}"))
    changed = both.where(F.col("now").isNull() | F.col("was").isNull() | ~same)
    row = F.coalesce("now", F.col("was").withField("removed", F.lit(True)))
    if len(new) > 1:
        append_entry(spark.createDataFrame([(t,) for t in new], "at long").coalesce(1), f"{table}/_times", new[-1])
    append_entry(changed.select("gold_record_id", row.alias("row"), "at").select("gold_record_id", "row.*", "at"), table, new[-1])
    return new


def published_times(spark: SparkSession, table: str) -> set[int]:
    """The times of all published versions."""
    entries = log_entries(spark, table)
    together = read_log(spark, f"{table}/_times", "at long").where(F.col("entry").isin(entries)) if entries else None
    return {*entries, *([r.at for r in together.collect()] if together else [])}


def _log(spark: SparkSession, table: str) -> DataFrame:
    """What all versions changed, each row with its version's time ``at``."""
    rows = read_log(spark, table, f"{GOLD_REVISION_SCHEMA}, at long")
    return rows.withColumn("at", F.coalesce("at", "entry")).drop("entry")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per gold group and unbroken stretch of versions with the same figures.

    ``published_from`` is the time of the stretch's first version and ``published_to`` that of the
    first version after it, or NULL for what still holds.
    """
    following = F.lead("at").over(Window.partitionBy("gold_record_id").orderBy("at"))
    stretches = _log(spark, table).withColumn("until", following).where("not removed")
    times = F.timestamp_micros("at").alias("published_from"), F.timestamp_micros("until").alias("published_to")
    return stretches.select(*GROUP, *times, *MEASURES)


def gold_as_of(spark: SparkSession, table: str, time: dt.datetime) -> DataFrame:
    """Gold as it stood at a time; without rows before the first version."""
    then = (F.col("published_from") <= F.lit(time)) & (F.col("published_to").isNull() | (F.col("published_to") > F.lit(time)))
    return read_history(spark, table).where(then).select(*GOLD_COLUMNS)
