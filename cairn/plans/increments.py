"""Comparing and replaying loads: gold change sets and the ingest-run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["trip_count", "total_revenue", "avg_distance"]


def gold_change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups added, removed, changed or unchanged between two gold tables, by gold_record_id.

    Measures compare NULL-safely (NULL equals NULL, NaN equals NaN).
    """
    b = before.select("gold_record_id", *[F.col(c).alias(f"b_{c}") for c in ["month", "pickup_zone", "dropoff_zone", *MEASURES]])
    a = after.select("gold_record_id", *[F.col(c).alias(f"a_{c}") for c in ["month", "pickup_zone", "dropoff_zone", *MEASURES]])
    j = b.join(a, "gold_record_id", "full_outer")
    same = None
    for m in MEASURES:
        eq = F.col(f"b_{m}").eqNullSafe(F.col(f"a_{m}"))
        same = eq if same is None else same & eq
    in_b = F.col("b_trip_count").isNotNull()
    in_a = F.col("a_trip_count").isNotNull()
    change = (
        F.when(~in_b, "added").when(~in_a, "removed").when(same, "unchanged").otherwise("changed")
    )
    return j.select(
        "gold_record_id",
        F.coalesce(F.col("a_month"), F.col("b_month")).alias("month"),
        F.when(in_a, F.col("a_pickup_zone")).otherwise(F.col("b_pickup_zone")).alias("pickup_zone"),
        F.when(in_a, F.col("a_dropoff_zone")).otherwise(F.col("b_dropoff_zone")).alias("dropoff_zone"),
        change.alias("change"),
        F.col("b_trip_count").alias("trip_count_before"),
        F.col("a_trip_count").alias("trip_count_after"),
        F.col("b_total_revenue").alias("total_revenue_before"),
        F.col("a_total_revenue").alias("total_revenue_after"),
        F.col("b_avg_distance").alias("avg_distance_before"),
        F.col("a_avg_distance").alias("avg_distance_after"),
    )


def _next_run_intervals(runs: DataFrame, outcomes: list[str]) -> DataFrame:
    """For the runs with one of ``outcomes``: the interval (previous such run, this run]."""
    chosen = runs.where(F.col("outcome").isin(outcomes))
    w = Window.orderBy("requested_at", "run_id")
    return chosen.select(
        "run_id",
        F.col("requested_at").alias("upto"),
        F.lag("requested_at").over(w).alias("after"),
    )


def _assign(files: DataFrame, intervals: DataFrame, name: str) -> DataFrame:
    """Attach to each file the first run of ``intervals`` requested at or after its arrival.

    A range join written as an equi-join on day buckets: each interval is
    spread over the days it covers and each file meets only the intervals of
    its own arrival day, then the exact bound filters.
    """
    days = intervals.select(
        "run_id",
        "upto",
        "after",
        F.explode(
            F.sequence(
                F.to_date(F.coalesce(F.col("after"), F.col("upto"))),
                F.to_date(F.col("upto")),
            )
        ).alias("_day"),
    )
    # Files that arrived before the first run belong to its open-ended interval.
    first_day = F.to_date(intervals.select(F.min("upto")).scalar())
    f = files.withColumn("_day", F.greatest(F.to_date(F.col("arrived_at")), first_day))
    j = f.join(days, "_day", "inner").where(
        (F.col("arrived_at") <= F.col("upto")) & (F.col("after").isNull() | (F.col("arrived_at") > F.col("after")))
    )
    return j.select("source_file", F.col("run_id").alias(name))


def first_versions(files: DataFrame, runs: DataFrame) -> DataFrame:
    """For each file (source_file, arrived_at) the time ``at`` of the first succeeded run after its arrival.

    Times are in microseconds since 1970, UTC. Files that no such run has seen yet have no row.
    """
    intervals = _next_run_intervals(runs, ["succeeded"]).withColumn("run_id", F.unix_micros("upto"))
    return _assign(files, intervals, "at")


def run_ingest_log(runs: DataFrame, files: DataFrame) -> DataFrame:
    """What each scheduled run loaded, replaying runs stopped between data and manifest.

    ``files``: one row per counted trip file with rows: source_file, arrived_at,
    bronze_rows. A run sees files arrived by its start and takes those not yet
    in the manifest. A file's rows are first written by the first run after its
    arrival that got as far as writing data; it is recorded by the first
    succeeded run after its arrival; later runs skip it. Replays of a stopped
    run rewrite the same rows, so they add none.
    """
    writes = _assign(files, _next_run_intervals(runs, ["succeeded", "stopped_after_data"]), "write_run")
    records = _assign(files, _next_run_intervals(runs, ["succeeded"]), "record_run")
    per_file = files.join(writes, "source_file", "left").join(records, "source_file", "left")
    added = per_file.groupBy(F.col("write_run").alias("run_id")).agg(F.sum("bronze_rows").alias("rows_added"))
    recorded = per_file.groupBy(F.col("record_run").alias("run_id")).agg(F.count(F.lit(1)).alias("files_recorded"))
    return (
        runs.join(added, "run_id", "left")
        .join(recorded, "run_id", "left")
        .select(
            "run_id",
            "requested_at",
            "outcome",
            F.coalesce(F.col("files_recorded"), F.lit(0)).cast("long").alias("files_recorded"),
            F.coalesce(F.col("rows_added"), F.lit(0)).cast("long").alias("rows_added"),
        )
    )
