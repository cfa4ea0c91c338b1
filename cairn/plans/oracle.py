"""Reference SQL (DuckDB dialect) stating what the layered tables and reports return.

Each constant is one query over the input tables registered as views under their
own names (``taxi_trips``, ``trip_deliveries``, ``zone_lookup``, ``ingest_runs``).
They are written independently of the DataFrame plans, row-level and without
the plans' pre-aggregation, and the tests compare the two.
"""

from __future__ import annotations


def _txt(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), 'NULL')"


def _dbl(expr: str) -> str:
    return f"coalesce(CASE WHEN isnan({expr}) THEN 'NaN' ELSE CAST({expr} AS VARCHAR) END, 'NULL')"


_SOURCE = [
    ("VendorID", _txt),
    ("tpep_pickup_datetime", _txt),
    ("tpep_dropoff_datetime", _txt),
    ("passenger_count", _txt),
    ("trip_distance", _dbl),
    ("RatecodeID", _txt),
    ("store_and_fwd_flag", _txt),
    ("PULocationID", _txt),
    ("DOLocationID", _txt),
    ("payment_type", _txt),
    ("fare_amount", _dbl),
    ("extra", _dbl),
    ("mta_tax", _dbl),
    ("tip_amount", _dbl),
    ("tolls_amount", _dbl),
    ("improvement_surcharge", _dbl),
    ("total_amount", _dbl),
    ("congestion_surcharge", _dbl),
    ("airport_fee", _dbl),
    ("cbd_congestion_fee", _dbl),
]
_SOURCE_COLS = ", ".join(c for c, _ in _SOURCE)
_RAW_KEY = "sha256(concat_ws('||', " + ", ".join(f(c) for c, f in _SOURCE) + ", " + _txt("source_file") + "))"
_TRIP_KEY = "sha256(concat_ws('||', " + ", ".join(f(c) for c, f in _SOURCE) + "))"
_TRIP_ID = (
    "sha256(concat_ws('||', "
    + ", ".join(
        [
            _txt("pickup_datetime"),
            _txt("dropoff_datetime"),
            _txt("pickup_month"),
            _dbl("trip_duration_minutes"),
            _dbl("trip_distance"),
            _dbl("total_amount"),
            _txt("pulocationid"),
            _txt("dolocationid"),
            _txt("payment_type"),
            "raw_trip_id",
        ]
    )
    + "))"
)

# Shared CTEs: counted deliveries, bronze, silver lookup and silver trips.
LAYERS_SQL = f"""
WITH first_delivery AS (
  SELECT delivery_id, file_name, arrived_at FROM (
    SELECT delivery_id, file_name, arrived_at,
           row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) AS rn
    FROM trip_deliveries
    WHERE entry_type = 'file' AND regexp_matches(file_name, '^yellow_tripdata_[^/]*\\.parquet$')
  ) WHERE rn = 1
),
raw AS (
  SELECT t.* FROM taxi_trips t WHERE t.delivery_id IN (SELECT delivery_id FROM first_delivery)
),
bronze AS (
  SELECT DISTINCT ON (raw_trip_id) raw_trip_id, source_file, {_SOURCE_COLS}
  FROM (SELECT {_RAW_KEY} AS raw_trip_id, source_file, {_SOURCE_COLS} FROM raw)
),
lk AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(LocationID, '^\\s*[+-]?[0-9]+\\s*$')
         THEN try_cast(trim(LocationID) AS INTEGER) END AS locationid,
    trim(Borough, ' ') AS borough, trim(Zone, ' ') AS zone, trim(service_zone, ' ') AS service_zone
  FROM zone_lookup WHERE LocationID IS NOT NULL
),
std AS (
  SELECT raw_trip_id, source_file,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    date_trunc('month', tpep_pickup_datetime) AS pickup_month,
    CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60 AS trip_duration_minutes,
    trip_distance, total_amount,
    CAST(PULocationID AS INTEGER) AS pulocationid,
    CAST(DOLocationID AS INTEGER) AS dolocationid,
    CAST(payment_type AS INTEGER) AS payment_type,
    NOT coalesce(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                 OR tpep_dropoff_datetime < tpep_pickup_datetime
                 OR trip_distance < 0 OR total_amount < 0, false) AS is_valid_record
  FROM bronze
),
silver AS (
  SELECT {_TRIP_ID} AS trip_id, * FROM std
)
"""

BRONZE_TRIPS_SQL = LAYERS_SQL + "SELECT * FROM bronze"

SILVER_TRIPS_SQL = (
    LAYERS_SQL
    + """SELECT trip_id, pickup_datetime, dropoff_datetime, pickup_month, trip_duration_minutes,
       trip_distance, total_amount, pulocationid, dolocationid, payment_type, is_valid_record FROM silver"""
)

SILVER_LOOKUP_SQL = LAYERS_SQL + "SELECT * FROM lk"

BRONZE_LOOKUP_SQL = """
SELECT DISTINCT ON (raw_lookup_id) *
FROM (
  SELECT LocationID, Borough, Zone, service_zone, 'taxi_zone_lookup.csv' AS source_file,
         sha256(concat_ws('||', coalesce(LocationID, 'NULL'), coalesce(Borough, 'NULL'),
                coalesce(Zone, 'NULL'), coalesce(service_zone, 'NULL'), 'taxi_zone_lookup.csv')) AS raw_lookup_id
  FROM zone_lookup
)
"""


def _cents(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN CAST(round({expr} * 100) AS HUGEINT) END"


def _rounded_mean(expr: str) -> str:
    s = f"sum({_cents(expr)})"
    n = f"count({_cents(expr)})"
    return (
        f"CASE WHEN bool_or(isnan({expr})) THEN CAST('nan' AS DOUBLE) "
        f"WHEN {n} = 0 THEN NULL "
        f"WHEN {s} >= 0 THEN CAST((2 * {s} + {n}) // (2 * {n}) AS DOUBLE) / 100 "
        f"ELSE -CAST((2 * (-{s}) + {n}) // (2 * {n}) AS DOUBLE) / 100 END"
    )


def _exact_sum(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


GOLD_BODY = f"""
, gold AS (
  SELECT sha256(concat_ws('||', {_txt('month')}, {_txt('pickup_zone')}, {_txt('dropoff_zone')})) AS gold_record_id,
         month, pickup_zone, dropoff_zone, count(*) AS trip_count,
         {_exact_sum('total_amount')} AS total_revenue,
         {_rounded_mean('trip_distance')} AS avg_distance
  FROM (
    SELECT s.pickup_month AS month, p.zone AS pickup_zone, d.zone AS dropoff_zone, s.total_amount, s.trip_distance
    FROM silver s
    LEFT JOIN lk p ON p.locationid = s.pulocationid
    LEFT JOIN lk d ON d.locationid = s.dolocationid
    WHERE s.is_valid_record
  )
  GROUP BY month, pickup_zone, dropoff_zone
)
"""

GOLD_ZONE_PAIR_METRICS_SQL = LAYERS_SQL + GOLD_BODY + "SELECT * FROM gold"

GOLD_PREVIEW_SQL = (
    LAYERS_SQL
    + GOLD_BODY
    + """SELECT * FROM gold
ORDER BY month, pickup_zone NULLS FIRST, dropoff_zone NULLS FIRST LIMIT 20"""
)



def _sum_with_nan(expr: str) -> str:
    return f"CASE WHEN bool_or(isnan({expr})) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum({_cents(expr)}) AS DOUBLE) / 100 END"


GOLD_FILE_CONTRIBUTIONS_SQL = (
    LAYERS_SQL
    + f"""
SELECT sha256(concat_ws('||', {_txt('month')}, {_txt('pickup_zone')}, {_txt('dropoff_zone')})) AS gold_record_id,
       month, pickup_zone, dropoff_zone, source_file, count(*) AS trips,
       {_exact_sum('total_amount')} AS revenue, {_sum_with_nan('trip_distance')} AS distance, count(trip_distance) AS distance_trips
FROM (
  SELECT s.pickup_month AS month, p.zone AS pickup_zone, d.zone AS dropoff_zone, s.source_file, s.total_amount, s.trip_distance
  FROM silver s
  LEFT JOIN lk p ON p.locationid = s.pulocationid
  LEFT JOIN lk d ON d.locationid = s.dolocationid
  WHERE s.is_valid_record
)
GROUP BY month, pickup_zone, dropoff_zone, source_file
"""
)


def _profile(dataset: str, relation: str, position: int, column: str, declared: str) -> str:
    """SQL for one row of the data card."""
    numbers = f" FILTER (WHERE NOT isnan({column}))" if declared == "double" else ""
    low, high = (f"{end}({column}){numbers}" for end in ("min", "max"))
    text = (lambda e: _dbl(f"({e} + 0.0)")) if declared == "double" else _txt
    value = f"{column} + 0.0" if declared == "double" else column
    ends = ", ".join(f"CASE WHEN {e} IS NOT NULL THEN {text(e)} END" for e in (low, high))
    return f"SELECT '{dataset}', '{column}', {position}, '{declared}', count(*), count(*) - count({column}), 0, count(DISTINCT {value}), {ends} FROM {relation}"

QUALITY_REPORT_SQL = (
    LAYERS_SQL
    + """
SELECT 'invalid_time_records' AS metric, count(*) FILTER (WHERE dropoff_datetime < pickup_datetime)::BIGINT AS value FROM silver
UNION ALL
SELECT 'negative_values', count(*) FILTER (WHERE trip_distance < 0 OR total_amount < 0)::BIGINT FROM silver
UNION ALL
SELECT 'missing_location_lookup', count(*) FILTER (WHERE pulocationid IS NULL
       OR pulocationid NOT IN (SELECT locationid FROM lk WHERE locationid IS NOT NULL))::BIGINT FROM silver
UNION ALL
SELECT 'invalid_records_silver', count(*) FILTER (WHERE NOT is_valid_record)::BIGINT FROM silver
"""
)

QUALITY_THRESHOLD_CHECK_SQL = f"""
WITH report AS ({QUALITY_REPORT_SQL}),
limits(metric, op, threshold) AS (VALUES
  ('invalid_time_records', '<', 100::BIGINT),
  ('negative_values', '<', 200000::BIGINT),
  ('missing_location_lookup', '=', 0::BIGINT),
  ('invalid_records_silver', '<', 200000::BIGINT))
SELECT r.metric, r.value, l.op, l.threshold,
       CASE WHEN l.op = '<' THEN r.value < l.threshold ELSE r.value = l.threshold END AS passed
FROM report r JOIN limits l USING (metric)
"""

CONTRACT_CONFORMANCE_SQL = """
SELECT 'taxi_zone_lookup' AS dataset, 'locationid' AS column_name, 'int' AS target_type,
       count(LocationID)::BIGINT AS non_null,
       count(*) FILTER (WHERE LocationID IS NOT NULL AND NOT (
           regexp_matches(LocationID, '^\\s*[+-]?[0-9]+\\s*$')
           AND try_cast(trim(LocationID) AS HUGEINT) BETWEEN -2147483648 AND 2147483647))::BIGINT AS failed
FROM zone_lookup
UNION ALL SELECT 'taxi_zone_lookup', 'borough', 'string', count(Borough)::BIGINT, 0::BIGINT FROM zone_lookup
UNION ALL SELECT 'taxi_zone_lookup', 'zone', 'string', count(Zone)::BIGINT, 0::BIGINT FROM zone_lookup
UNION ALL SELECT 'taxi_zone_lookup', 'service_zone', 'string', count(service_zone)::BIGINT, 0::BIGINT FROM zone_lookup
UNION ALL SELECT 'yellow_taxi_clean', 'pickup_datetime', 'timestamp', count(tpep_pickup_datetime)::BIGINT, 0::BIGINT FROM taxi_trips
UNION ALL SELECT 'yellow_taxi_clean', 'dropoff_datetime', 'timestamp', count(tpep_dropoff_datetime)::BIGINT, 0::BIGINT FROM taxi_trips
UNION ALL SELECT 'yellow_taxi_clean', 'trip_distance', 'double', count(trip_distance)::BIGINT, 0::BIGINT FROM taxi_trips
UNION ALL SELECT 'yellow_taxi_clean', 'total_amount', 'double', count(total_amount)::BIGINT, 0::BIGINT FROM taxi_trips
UNION ALL SELECT 'yellow_taxi_clean', 'pulocationid', 'int', count(PULocationID)::BIGINT, 0::BIGINT FROM taxi_trips
UNION ALL SELECT 'yellow_taxi_clean', 'dolocationid', 'int', count(DOLocationID)::BIGINT, 0::BIGINT FROM taxi_trips
UNION ALL SELECT 'yellow_taxi_clean', 'payment_type', 'int', count(payment_type)::BIGINT,
       count(*) FILTER (WHERE payment_type NOT BETWEEN -2147483648 AND 2147483647)::BIGINT FROM taxi_trips
"""

ORACLE_SQL: dict[str, str] = {
}
