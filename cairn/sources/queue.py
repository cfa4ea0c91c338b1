"""The file queue's delivery log: which delivered entries count as trip files.

An entry counts when it is a file whose name matches the trip-file pattern
(case-sensitive). When a name is delivered more than once, the earliest delivery
(smallest ``arrived_at``, then smallest ``delivery_id``) wins and later
deliveries of that name are ignored, whatever their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.plans.schema import TRIP_FILE_REGEX


def is_trip_file(entry_type: Column, file_name: Column) -> Column:
    """Whether a queue entry is a trip file by type and name."""
    return (entry_type == F.lit("file")) & file_name.rlike(TRIP_FILE_REGEX)


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per trip-file name: its earliest delivery.

    Columns: file_name, delivery_id, arrived_at, modified_at. An aggregate with a
    map-side partial step, so each partition sends at most one row per name.
    """
    files = deliveries.where(is_trip_file(F.col("entry_type"), F.col("file_name")))
    first = files.groupBy("file_name").agg(
        F.min(F.struct("arrived_at", "delivery_id", "modified_at")).alias("d")
    )
    return first.select(
        "file_name",
        F.col("d.delivery_id").alias("delivery_id"),
        F.col("d.arrived_at").alias("arrived_at"),
        F.col("d.modified_at").alias("modified_at"),
    )


def delivery_dispositions(deliveries: DataFrame) -> DataFrame:
    """Every delivery with its rank among deliveries of the same name.

    Adds ``is_trip_file`` and ``is_first`` (earliest delivery of a trip-file name).
    """
    first = first_deliveries(deliveries).select(
        F.col("delivery_id").alias("_first_id"), F.lit(True).alias("_is_first")
    )
    return (
        deliveries.withColumn("is_trip_file", is_trip_file(F.col("entry_type"), F.col("file_name")))
        .join(first, F.col("delivery_id") == F.col("_first_id"), "left")
        .withColumn("is_first", F.coalesce(F.col("_is_first"), F.lit(False)))
        .drop("_first_id", "_is_first")
    )
