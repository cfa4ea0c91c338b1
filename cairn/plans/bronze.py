"""Bronze: raw rows kept as delivered, with lineage and a row fingerprint.

A bronze trip row is one distinct row of one trip file: exact repeats inside a
file collapse, while the same trip delivered in two files stays twice, because
``source_file`` is part of the fingerprint. The fingerprint ``raw_trip_id``
hashes the 20 source columns in source order, then ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.fingerprint import fingerprint
from cairn.plans.schema import (
    BRONZE_LOOKUP_COLUMNS,
    BRONZE_TRIP_COLUMNS,
    LOOKUP_COLUMNS,
    LOOKUP_FILE_NAME,
    TRIP_SOURCE_COLUMNS,
    TRIP_SOURCE_FIELDS,
)
from cairn.sources.queue import first_deliveries

# A task keeps its different rows in memory to find repeats, so it gets no more than about this many.
TASK_ROWS = 250_000


def counted_trip_rows(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Trip rows of each file name's earliest delivery; later redeliveries are ignored.

    ``trips`` carries ``delivery_id``; the earliest deliveries form a small side
    (one row per file), so the semi-join keeps the trip side unshuffled.
    """
    first = first_deliveries(deliveries).select("delivery_id")
    return trips.join(first, "delivery_id", "left_semi")


def with_source_types(df: DataFrame) -> DataFrame:
    """Cast the 20 source columns to their declared types, keeping ``source_file``."""
    return df.select(
        F.col("source_file").cast("string").alias("source_file"),
        *[F.col(n).cast(t).alias(n) for n, t in TRIP_SOURCE_FIELDS],
    )


def raw_trip_id(df: DataFrame) -> Column:
    """Fingerprint of the 20 source columns, then ``source_file``."""
    fields = [(F.col(n), t) for n, t in TRIP_SOURCE_FIELDS] + [(F.col("source_file"), T.StringType())]
    return fingerprint(fields)


def trip_content_key() -> Column:
    """Fingerprint of the 20 source columns alone: equal trips in any file share it."""
    return fingerprint([(F.col(n), t) for n, t in TRIP_SOURCE_FIELDS])


def bronze_trips(raw: DataFrame, load_time: Column | None = None, pieces: Column | None = None, rows: int | None = None) -> DataFrame:
    """Bronze trip rows from raw rows carrying ``source_file`` and the 20 source columns.

    One row per distinct ``(source_file, 20 columns)``; NULL equals NULL and NaN
    equals NaN. Rows are hash-partitioned on the whole row, so equal rows meet
    in one task and no hot file, zone or value concentrates work; the distinct
    then needs no further exchange. Repeats are rare (well under 1%), so a
    map-side combine would shrink nothing and is skipped: the scan tasks only
    partition, and both the distinct and the fingerprint run on all reducers.

    With ``pieces``, the number of tasks that a row's file is dealt to, each file's rows lie
    together instead, so that they can be written by file without being dealt out again.

    ``rows``, the number of raw rows, sets how many tasks share them. Without it the session's number
    of shuffle partitions does, and many rows then fill the memory of each task.
    """
    load_time = F.current_timestamp() if load_time is None else load_time
    typed = with_source_types(raw)
    row = [F.col(c) for c in typed.columns]
    tasks = [] if rows is None else [max(raw.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))]
    if pieces is None:
        dealt = typed.repartition(*tasks, *row)
    else:
        dealt = typed.withColumn("_piece", F.pmod(F.hash(*row), pieces)).repartition(*tasks, "source_file", "_piece")
    distinct = dealt.distinct()
    keyed = distinct.withColumn("raw_trip_id", raw_trip_id(distinct))
    return keyed.withColumn("load_timestamp", load_time.cast("timestamp")).select(*BRONZE_TRIP_COLUMNS)


def bronze_lookup(lookup_raw: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Snapshot of the lookup CSV: values exactly as stored, lineage, fingerprint.

    Rows that differ in any character stay apart; exact repeats collapse.
    """
    load_time = F.current_timestamp() if load_time is None else load_time
    df = lookup_raw.select(*[F.col(c).cast("string").alias(c) for c in LOOKUP_COLUMNS]).withColumn(
        "source_file", F.lit(LOOKUP_FILE_NAME)
    )
    fields = [(F.col(c), T.StringType()) for c in [*LOOKUP_COLUMNS, "source_file"]]
    return (
        df.withColumn("raw_lookup_id", fingerprint(fields))
        .dropDuplicates(["raw_lookup_id"])
        .withColumn("load_timestamp", load_time.cast("timestamp"))
        .select(*BRONZE_LOOKUP_COLUMNS)
    )


__all__ = [
    "TRIP_SOURCE_COLUMNS",
    "bronze_lookup",
    "bronze_trips",
    "counted_trip_rows",
    "raw_trip_id",
    "trip_content_key",
    "with_source_types",
]
