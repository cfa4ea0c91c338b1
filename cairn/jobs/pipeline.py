"""Jobs that maintain stored layers: full refresh, incremental silver and gold,
change sets between loads, and the replay of scheduled ingest runs.

Stored tables go to a new folder under the session's checkpoint dir, the shared
folder the cluster names for intermediate data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.jobs.inputs import TripTables
from cairn.plans import history, increments, layers
from cairn.plans.gold import gold_from_sums, gold_versions
from cairn.sources.queue import first_deliveries
from cairn.sources.tables import ensure_checkpoint_dir, work_dir

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _layers(spark: SparkSession, purpose: str) -> layers.Layers:
    ensure_checkpoint_dir(spark)
    return layers.Layers(work_dir(spark, purpose))


def _split(t: TripTables, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Counted trip rows of files whose earliest delivery arrived by ``cutoff``, and the rest."""
    first = first_deliveries(t.deliveries)
    t_cut: Column = F.lit(cutoff)
    early = first.where(F.col("arrived_at") <= t_cut).select("delivery_id")
    late = first.where(F.col("arrived_at") > t_cut).select("delivery_id")
    return t.trips.join(early, "delivery_id", "left_semi"), t.trips.join(late, "delivery_id", "left_semi")


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage from raw trips and lookup to gold and quality counts; return gold."""
    t = TripTables(spark, tables_dir)
    return layers.refresh(spark, _layers(spark, "refresh"), t.raw_rows, t.zone_lookup)


def silver_incremental_append(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Silver for files up to ``cutoff`` is stored; only the later files' silver rows are added."""
    t = TripTables(spark, tables_dir)
    lay = _layers(spark, "silver-append")
    for rows in _split(t, cutoff):
        layers.load_bronze(spark, lay, rows)
        layers.cover_files(spark, lay)
    return layers.read_silver(spark, lay)


def gold_incremental_upsert(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Gold for files up to ``cutoff`` is stored; later files update only the months they touch."""
    t = TripTables(spark, tables_dir)
    lay = _layers(spark, "gold-upsert")
    layers.replace_lookup(spark, lay, t.zone_lookup)
    for rows in _split(t, cutoff):
        layers.load_bronze(spark, lay, rows)
        layers.bring_up_to_date(spark, lay)
    return layers.read_gold(spark, lay)


def gold_change_set(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Gold groups added, removed, changed or unchanged by the files that arrived after ``cutoff``."""
    t = TripTables(spark, tables_dir)
    early = first_deliveries(t.deliveries).where(F.col("arrived_at") <= F.lit(cutoff)).select(F.col("file_name").alias("source_file"))
    return increments.gold_change_set(gold_from_sums(t.sums.join(early, "source_file", "left_semi"), t.lookup), t.gold)


def run_ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each scheduled ingest run loaded, stopped runs included."""
    t = TripTables(spark, tables_dir)
    per_file = t.bronze.groupBy("source_file").agg(F.count(F.lit(1)).alias("bronze_rows"))
    arrivals = first_deliveries(t.deliveries).select(F.col("file_name").alias("source_file"), "arrived_at")
    files = per_file.join(arrivals, "source_file", "inner")
    return increments.run_ingest_log(t.ingest_runs, files)


def gold_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as each succeeded ingest run published it, from the files that had arrived by then."""
    t = TripTables(spark, tables_dir)
    arrivals = first_deliveries(t.deliveries).select(F.col("file_name").alias("source_file"), "arrived_at")
    runs = t.ingest_runs.where("outcome = 'succeeded'").select(F.unix_micros("requested_at")).distinct().collect()
    sums = t.sums.join(increments.first_versions(arrivals, t.ingest_runs), "source_file")
    table = work_dir(spark, "gold-history")
    history.publish_versions(gold_versions(sums, t.lookup), table, sorted(at for (at,) in runs))
    return history.read_history(spark, table)
