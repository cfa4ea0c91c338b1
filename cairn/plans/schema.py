"""Declared schemas, column names and published limits of the trip data product."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 columns of a trip file, in source order; the order feeds raw_trip_id.
TRIP_SOURCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
TRIP_SOURCE_COLUMNS = [name for name, _ in TRIP_SOURCE_FIELDS]
TRIP_FILE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_SOURCE_FIELDS])

# Name pattern of trip files in the queue and the raw folder (a glob, case-sensitive).
TRIP_FILE_GLOB = "yellow_tripdata_*.parquet"
TRIP_FILE_REGEX = r"^yellow_tripdata_[^/]*\.parquet$"

# The zone lookup CSV: its name and its columns, all read as text.
LOOKUP_FILE_NAME = "taxi_zone_lookup.csv"
LOOKUP_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

BRONZE_TRIP_COLUMNS = ["raw_trip_id", "source_file", *TRIP_SOURCE_COLUMNS, "load_timestamp"]
BRONZE_LOOKUP_COLUMNS = [*LOOKUP_COLUMNS, "source_file", "load_timestamp", "raw_lookup_id"]
# Records of what is stored; each also has ``processed_at``, and of several for one file or month the latest counts.
# Which delivery of a file bronze holds.
MANIFEST_SCHEMA = "source_file string, delivery string"
# Which delivery of a file the tables after bronze were made from, and the months of its valid trips.
COVERED_SCHEMA = "source_file string, delivery string, months array<timestamp_ntz>"
# Files that could not be read, and why.
UNREADABLE_SCHEMA = "source_file string, delivery string, reason string"
# What each month of gold was made from.
GOLD_INPUTS_SCHEMA = "month timestamp_ntz, inputs string"

SILVER_LOOKUP_COLUMNS = ["locationid", "borough", "zone", "service_zone"]
SILVER_TRIP_COLUMNS = [
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_month",
    "trip_duration_minutes",
    "trip_distance",
    "total_amount",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "is_valid_record",
]
# Fields of trip_id, in order.
TRIP_ID_FIELDS = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_month",
    "trip_duration_minutes",
    "trip_distance",
    "total_amount",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "raw_trip_id",
]

GOLD_COLUMNS = [
    "gold_record_id",
    "month",
    "pickup_zone",
    "dropoff_zone",
    "trip_count",
    "total_revenue",
    "avg_distance",
]

# What a published version of gold changed; ``removed`` tells of a group that it no longer has.
GOLD_REVISION_SCHEMA = (
    "gold_record_id string, month timestamp_ntz, pickup_zone string, dropoff_zone string, "
    "trip_count long, total_revenue double, avg_distance double, removed boolean"
)

# Published data-quality limits: metric, comparison, threshold.
QUALITY_LIMITS: list[tuple[str, str, int]] = [
    ("invalid_time_records", "<", 100),
    ("negative_values", "<", 200000),
    ("missing_location_lookup", "=", 0),
    ("invalid_records_silver", "<", 200000),
]
QUALITY_METRICS = [m for m, _, _ in QUALITY_LIMITS]

# Published column types of the silver datasets and the raw column each comes from.
PUBLISHED_COLUMNS: list[tuple[str, str, str, str]] = [
    ("taxi_zone_lookup", "locationid", "int", "LocationID"),
    ("taxi_zone_lookup", "borough", "string", "Borough"),
    ("taxi_zone_lookup", "zone", "string", "Zone"),
    ("taxi_zone_lookup", "service_zone", "string", "service_zone"),
    ("yellow_taxi_clean", "pickup_datetime", "timestamp", "tpep_pickup_datetime"),
    ("yellow_taxi_clean", "dropoff_datetime", "timestamp", "tpep_dropoff_datetime"),
    ("yellow_taxi_clean", "trip_distance", "double", "trip_distance"),
    ("yellow_taxi_clean", "total_amount", "double", "total_amount"),
    ("yellow_taxi_clean", "pulocationid", "int", "PULocationID"),
    ("yellow_taxi_clean", "dolocationid", "int", "DOLocationID"),
    ("yellow_taxi_clean", "payment_type", "int", "payment_type"),
]
