"""Input tables of the trip product and the layers derived from them.

The queue's delivery log decides which trip rows count: each file name's
earliest delivery. Bronze, silver and gold are derived lazily, so a job that
needs only silver never plans gold.

Derived layers are stored once per input snapshot: the first job that needs
bronze (or silver, or gold) writes it as Parquet under the session's shared
checkpoint folder, and later jobs in the session read it back, as reports read
stored layers in production instead of recomputing them. The snapshot key is
the input files' paths, sizes and modification times, so changed inputs are
never served from an older store; a store that has disappeared is rebuilt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cairn.plans.bronze import bronze_lookup, bronze_trips, counted_trip_rows
from cairn.plans.gold import gold_from_sums, trip_sums
from cairn.plans.schema import SILVER_TRIP_COLUMNS
from cairn.plans.silver import silver_lookup, silver_trips
from cairn.sources.stored import SMALL_TASKS, current_path, replace_table, settings
from cairn.sources.tables import read_table, work_dir

INPUT_TABLES = ["taxi_trips", "trip_deliveries", "zone_lookup"]

# (application id, tables dir, input signature, layer) -> stored path
_STORED: dict[tuple, str] = {}


def input_signature(spark: SparkSession, tables_dir: str) -> tuple:
    """Paths, sizes and modification times of the input tables' files (metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for name in INPUT_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            sig.append((name, None))
            continue
        it = fs.listFiles(path, True)
        files = []
        while it.hasNext():
            st = it.next()
            files.append((str(st.getPath().toString()), int(st.getLen()), int(st.getModificationTime())))
        sig.append((name, tuple(sorted(files))))
    return tuple(sig)


@dataclass
class TripTables:
    """Lazy access to the input tables in ``tables_dir`` and their derived layers."""

    spark: SparkSession
    tables_dir: str

    @cached_property
    def trips(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "taxi_trips")

    @cached_property
    def deliveries(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "trip_deliveries")

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "zone_lookup")

    @cached_property
    def ingest_runs(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "ingest_runs")

    @cached_property
    def raw_rows(self) -> DataFrame:
        """Trip rows of each file name's earliest delivery."""
        return counted_trip_rows(self.trips, self.deliveries)

    @cached_property
    def _signature(self) -> tuple:
        return input_signature(self.spark, self.tables_dir)

    def _stored(self, layer: str, build: Callable[[], DataFrame], anew: bool = False) -> DataFrame:
        """The layer read from its store, which is written first if needed, or in any case if ``anew``."""
        key = (self.spark.sparkContext.applicationId, self.tables_dir, self._signature, layer)
        path = _STORED.setdefault(key, work_dir(self.spark, layer))
        if anew or current_path(self.spark, path) is None:
            rows = build()
            # Sums keep a state for nearly every trip, and a task reads at least one row group, so both are kept small.
            with settings(self.spark, SMALL_TASKS):
                replace_table(rows, path)
        return self.spark.read.parquet(current_path(self.spark, path))

    @cached_property
    def bronze(self) -> DataFrame:
        return self._stored("bronze", lambda: bronze_trips(self.raw_rows, rows=self.raw_rows.count()))

    @cached_property
    def bronze_lookup(self) -> DataFrame:
        return self.replace_bronze_lookup(self.zone_lookup)

    def replace_bronze_lookup(self, lookup_raw: DataFrame) -> DataFrame:
        """Replace the lookup snapshot with the rows of a lookup CSV."""
        return self._stored("bronze-lookup", lambda: bronze_lookup(lookup_raw), anew=True)

    @cached_property
    def lookup(self) -> DataFrame:
        """The cleaned (silver) zone lookup."""
        return silver_lookup(self.zone_lookup)

    def replace_lookup(self) -> DataFrame:
        """Replace the silver lookup from the bronze snapshot."""
        return self._stored("lookup", lambda: silver_lookup(self.bronze_lookup), anew=True)

    def _silver_rows(self, anew: bool = False) -> DataFrame:
        return self._stored("silver", lambda: silver_trips(self.bronze, keep=["source_file"]), anew)

    @cached_property
    def silver(self) -> DataFrame:
        return self._silver_rows().select(*SILVER_TRIP_COLUMNS)

    def replace_silver(self) -> DataFrame:
        """Replace the silver trip table from bronze."""
        return self._silver_rows(anew=True).select(*SILVER_TRIP_COLUMNS)

    @cached_property
    def sums(self) -> DataFrame:
        """Sums of silver trips per file, month and pair of zone ids."""
        return self._stored("sums", lambda: trip_sums(self._silver_rows()))

    @cached_property
    def gold(self) -> DataFrame:
        return self._stored("gold", lambda: gold_from_sums(self.sums, self.lookup))

    def replace_gold(self) -> DataFrame:
        """Replace the gold table from the sums and the lookup."""
        return self._stored("gold", lambda: gold_from_sums(self.sums, self.lookup), anew=True)
