"""Silver: cleaned lookup and standardised trips.

Silver trips keep every bronze row; invalid rows are flagged, not dropped, so the
quality checks can count them and gold can filter them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.casts import parse_int
from cairn.functions.fingerprint import fingerprint_of
from cairn.functions.timecols import duration_minutes, month_start
from cairn.plans.schema import SILVER_LOOKUP_COLUMNS, SILVER_TRIP_COLUMNS, TRIP_ID_FIELDS


def silver_lookup(lookup: DataFrame) -> DataFrame:
    """Clean the zone lookup.

    Rows without an id are dropped; the id is parsed as an integer (malformed text
    gives NULL but the row stays); the text columns lose outer U+0020 spaces only;
    then one row per distinct cleaned row, NULL equal to NULL.
    """
    return (
        lookup.where(F.col("LocationID").isNotNull())
        .select(
            parse_int(F.col("LocationID")).alias("locationid"),
            F.trim(F.col("Borough")).alias("borough"),
            F.trim(F.col("Zone")).alias("zone"),
            F.trim(F.col("service_zone")).alias("service_zone"),
        )
        .distinct()
        .select(*SILVER_LOOKUP_COLUMNS)
    )


def invalid_reason(pickup: Column, dropoff: Column, distance: Column, amount: Column) -> Column:
    """The first validity rule a trip breaks, or NULL when it breaks none."""
    return (
        F.when(pickup.isNull(), F.lit("pickup_null"))
        .when(dropoff.isNull(), F.lit("dropoff_null"))
        .when(dropoff < pickup, F.lit("dropoff_before_pickup"))
        .when(distance < F.lit(0.0), F.lit("negative_distance"))
        .when(amount < F.lit(0.0), F.lit("negative_amount"))
    )


def is_valid(pickup: Column, dropoff: Column, distance: Column, amount: Column) -> Column:
    """Never NULL: false when a time is missing, times are reversed or a measure is negative.

    NULL or NaN measures, zeros, equal times and unknown zones are valid.
    """
    return invalid_reason(pickup, dropoff, distance, amount).isNull()


def silver_trips(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Standardise bronze trips: rename, cast, derive month and duration, flag, key.

    ``keep`` names extra bronze columns to carry along (for reports that need a
    column silver drops); by default the 11 published columns are returned.
    """
    keep = keep or []
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    std = bronze.select(
        F.col("raw_trip_id"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        month_start(pickup).alias("pickup_month"),
        duration_minutes(pickup, dropoff).alias("trip_duration_minutes"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("PULocationID").try_cast("int").alias("pulocationid"),
        F.col("DOLocationID").try_cast("int").alias("dolocationid"),
        F.col("payment_type").try_cast("int").alias("payment_type"),
        is_valid(pickup, dropoff, F.col("trip_distance"), F.col("total_amount")).alias("is_valid_record"),
        *[F.col(c) for c in keep],
    )
    return std.withColumn("trip_id", fingerprint_of(std, TRIP_ID_FIELDS)).select(*SILVER_TRIP_COLUMNS, *keep)


def valid_trips(silver: DataFrame) -> DataFrame:
    """Silver trips with ``is_valid_record`` true."""
    return silver.where(F.col("is_valid_record"))
