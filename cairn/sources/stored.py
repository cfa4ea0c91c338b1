"""Stored tables that change while others read them.

A whole table is replaced through two slots. The replacement is written to the slot that is not in
use; then an empty marker file names it, and the table is that slot from there on. Creating a file
takes effect at once or not at all on every store, so a stop at any moment leaves a whole table:
the old one or the new one. Who has begun to read the old slot can go on until the replacement
after next.

Partitions inside the current slot are overwritten one by one, each with rows or without.

A log is a table that only grows, by one numbered entry at a time. An entry counts once its marker
file is there, so readers never see half of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = ("a", "b")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Sizes of what a task reads, for steps that keep a state for nearly every row.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
# Fingerprints are hex digits, half of which this codec saves.
CODEC = "zstd"


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what runs inside the block."""
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names inside a folder; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def _mark(spark: SparkSession, marker: str) -> bool:
    """Create an empty file; false if it was there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marker)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(path)


def current_path(spark: SparkSession, table: str) -> str | None:
    """The folder that holds the table's rows now, or None before its first write."""
    markers = sorted(_names(spark, f"{table}/_current"))
    return f"{table}/{markers[-1].split('.')[1]}" if markers else None


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The rows under a folder that may hold very many partitions.

    Unless told otherwise, Spark lists each partition in a task of its own, and starting such a
    task takes far longer than its listing.
    """
    tasks = min(int(spark.conf.get(LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    with settings(spark, {LISTING_TASKS: str(tasks)}):
        return spark.read.parquet(path)


def _by_partition(df: DataFrame, partition: str, gathered: bool) -> DataFrame:
    """``df`` dealt so that few tasks write into each partition.

    The rebalance lets adaptive execution merge small partitions and split a hot one over tasks;
    without it every task would write a file into every partition. Rows that are ``gathered`` by
    partition already, as those read from a table with the same partitions, stay where they are.
    """
    return df if gathered else df.hint("rebalance", partition)


def replace_table(df: DataFrame, table: str, partition: str | None = None, gathered: bool = False) -> None:
    """Replace the whole table with ``df``, which may read the table itself."""
    spark = df.sparkSession
    markers = sorted(_names(spark, f"{table}/_current"))
    number, slot = markers[-1].split(".") if markers else ("0", SLOTS[1])
    new = SLOTS[slot == SLOTS[0]]
    writer = _by_partition(df, partition, gathered).write.partitionBy(partition) if partition else df.write
    writer.mode("overwrite").option("compression", CODEC).parquet(f"{table}/{new}")
    if partition and not partition_folders(spark, f"{table}/{new}", partition):
        # Without a row there is no partition; an empty one keeps the columns known.
        df.drop(partition).where(F.lit(False)).write.parquet(f"{table}/{new}/{partition}={NULL_PARTITION}")
    if not _mark(spark, f"{table}/_current/{int(number) + 1:012d}.{new}"):
        raise RuntimeError(f"{table} was replaced by another job at the same time")


def overwrite_partitions(df: DataFrame, table: str, partition: str, emptied: list[str] | None = None, gathered: bool = False) -> None:
    """Replace the partitions that ``df`` has rows for; those of ``emptied`` that are stored become empty.

    Other partitions are not touched. A table without a first version gets one with these rows.
    """
    spark = df.sparkSession
    path = current_path(spark, table)
    if path is None:
        replace_table(df, table, partition, gathered)
        return
    rows = _by_partition(df, partition, gathered).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    rows.option("compression", CODEC).partitionBy(partition).parquet(path)
    if emptied:
        nothing = df.drop(partition).where(F.lit(False))
        for value, folder in partition_folders(spark, path, partition).items():
            if value in emptied:
                nothing.write.mode("overwrite").parquet(folder)


def partition_folders(spark: SparkSession, path: str, partition: str) -> dict[str | None, str]:
    """The folder of each value of the partition column."""
    folders = {}
    for name in _names(spark, path):
        if name.startswith(f"{partition}="):
            value = name.split("=", 1)[1]
            folders[None if value == NULL_PARTITION else unquote(value)] = f"{path}/{name}"
    return folders


def partition_files(spark: SparkSession, table: str, partition: str) -> dict[str | None, frozenset[str]]:
    """Names of the data files of each partition. A file's name is new with every write, so names tell what was written."""
    path = current_path(spark, table)
    folders = partition_folders(spark, path, partition) if path else {}
    return {value: frozenset(n for n in _names(spark, folder) if n.endswith(".parquet")) for value, folder in folders.items()}


def log_entries(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the entries that a log holds, in order."""
    return sorted(int(n) for n in _names(spark, f"{table}/_entries"))


def append_entry(df: DataFrame, table: str, number: int) -> None:
    """Add an entry to a log. What a stopped attempt at the same entry left is replaced."""
    df.write.mode("overwrite").parquet(f"{table}/entry={number}")
    _mark(df.sparkSession, f"{table}/_entries/{number}")


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all entries, each with the number of its ``entry``."""
    paths = [f"{table}/entry={n}" for n in log_entries(spark, table)]
    schema = f"{schema}, entry long"
    return spark.read.schema(schema).option("basePath", table).parquet(*paths) if paths else spark.createDataFrame([], schema)
