"""Reference SQL (DuckDB dialect) for the analytic reports and audits.

Built on the shared layer CTEs of ``cairn.plans.oracle``; written row-level,
independently of the DataFrame plans, and compared with them in the tests.
"""

from __future__ import annotations

from cairn.plans.oracle import GOLD_BODY, LAYERS_SQL, _TRIP_KEY


def _sum(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


def _mean(expr: str) -> str:
    ok = f"CASE WHEN NOT isnan({expr}) THEN {expr} END"
    return f"CAST(sum(CAST({ok} AS DECIMAL(18,2))) AS DOUBLE) / count({ok})"


_EXTRA = """
, valid AS (SELECT * FROM silver WHERE is_valid_record)
, bv AS (
  SELECT b.*, date_trunc('month', tpep_pickup_datetime) AS pickup_month,
         NOT coalesce(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                      OR tpep_dropoff_datetime < tpep_pickup_datetime
                      OR trip_distance < 0 OR total_amount < 0, false) AS is_valid_record
  FROM bronze b
)
, attrs AS (
  SELECT DISTINCT ON (locationid) locationid, zone, borough, service_zone
  FROM lk WHERE locationid IS NOT NULL
  ORDER BY locationid, zone NULLS LAST, borough NULLS FIRST, service_zone NULLS FIRST
)
"""
BASE = LAYERS_SQL + _EXTRA

MONTHLY_TRIP_VOLUME_SQL = BASE + f"""
SELECT pickup_month, count(*) AS trips, {_sum('total_amount')} AS revenue,
       {_mean('trip_distance')} AS avg_distance, avg(trip_duration_minutes) AS avg_duration_minutes
FROM valid GROUP BY pickup_month
"""

VENDOR_MONTHLY_SUMMARY_SQL = BASE + f"""
SELECT pickup_month, VendorID, count(*) AS trips,
       count(*) FILTER (WHERE NOT is_valid_record) AS invalid,
       count(*) FILTER (WHERE upper(trim(store_and_fwd_flag, ' ')) = 'Y') AS store_forward,
       {_sum('CASE WHEN is_valid_record THEN total_amount END')} AS valid_revenue
FROM bv GROUP BY pickup_month, VendorID
"""

PASSENGER_ACTIVITY_MONTHLY_SQL = BASE + """
SELECT pickup_month, passenger_count, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share_of_month
FROM bv WHERE is_valid_record GROUP BY pickup_month, passenger_count
"""

PAYMENT_MIX_MONTHLY_SQL = BASE + f"""
SELECT pickup_month, payment_type, count(*) AS trips, {_sum('total_amount')} AS revenue,
       {_sum('tip_amount')} AS tips,
       CASE WHEN {_sum('fare_amount')} <> 0 THEN {_sum('tip_amount')} / {_sum('fare_amount')} END AS tip_rate
FROM bv WHERE is_valid_record GROUP BY pickup_month, payment_type
"""

PAYMENT_TYPE_PIVOT_SQL = BASE + """
SELECT pickup_month,
  count(*) FILTER (WHERE payment_type = 0) AS type_0, count(*) FILTER (WHERE payment_type = 1) AS type_1,
  count(*) FILTER (WHERE payment_type = 2) AS type_2, count(*) FILTER (WHERE payment_type = 3) AS type_3,
  count(*) FILTER (WHERE payment_type = 4) AS type_4, count(*) FILTER (WHERE payment_type = 5) AS type_5,
  count(*) FILTER (WHERE payment_type NOT BETWEEN 0 AND 5) AS type_other,
  count(*) FILTER (WHERE payment_type IS NULL) AS type_null
FROM valid GROUP BY pickup_month
"""

SURCHARGE_REVENUE_MONTHLY_SQL = BASE + f"""
SELECT pickup_month, {_sum('extra')} AS extra_total, {_sum('mta_tax')} AS mta_tax_total,
       {_sum('improvement_surcharge')} AS improvement_total, {_sum('congestion_surcharge')} AS congestion_total,
       {_sum('airport_fee')} AS airport_fee_total, {_sum('cbd_congestion_fee')} AS cbd_fee_total,
       count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS cbd_missing
FROM bv WHERE is_valid_record GROUP BY pickup_month
"""

TRIP_DURATION_HISTOGRAM_SQL = BASE + """
SELECT pickup_month, CAST(least(5 * floor(trip_duration_minutes / 5), 120) AS INTEGER) AS bucket_start,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share
FROM valid GROUP BY 1, 2
"""

DURATION_PERCENTILES_MONTHLY_SQL = BASE + """
, d AS (
  SELECT pickup_month, trip_duration_minutes AS v,
         row_number() OVER (PARTITION BY pickup_month ORDER BY trip_duration_minutes) AS r,
         count(*) OVER (PARTITION BY pickup_month) AS c
  FROM valid WHERE trip_duration_minutes IS NOT NULL
), x AS (
  SELECT pickup_month, trip_distance AS v,
         row_number() OVER (PARTITION BY pickup_month ORDER BY trip_distance) AS r,
         count(*) OVER (PARTITION BY pickup_month) AS c
  FROM valid WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)
), dp AS (
  SELECT pickup_month, max(v) FILTER (WHERE r = ceil(c * 50 / 100.0)) AS duration_p50,
         max(v) FILTER (WHERE r = ceil(c * 90 / 100.0)) AS duration_p90 FROM d GROUP BY pickup_month
), xp AS (
  SELECT pickup_month, max(v) FILTER (WHERE r = ceil(c * 50 / 100.0)) AS distance_p50,
         max(v) FILTER (WHERE r = ceil(c * 90 / 100.0)) AS distance_p90 FROM x GROUP BY pickup_month
), n AS (SELECT pickup_month, count(*) AS n FROM valid GROUP BY pickup_month)
SELECT n.pickup_month, n.n, duration_p50, duration_p90, distance_p50, distance_p90
FROM n LEFT JOIN dp ON dp.pickup_month IS NOT DISTINCT FROM n.pickup_month
LEFT JOIN xp ON xp.pickup_month IS NOT DISTINCT FROM n.pickup_month
"""

ZONE_USAGE_SQL = BASE + f"""
, r AS (
  SELECT pickup_month, pulocationid AS location_id, 1 AS p, total_amount AS amt FROM valid
  UNION ALL
  SELECT pickup_month, dolocationid, 0, NULL FROM valid
), g AS (
  SELECT pickup_month, location_id, sum(p)::BIGINT AS pickups, (count(*) - sum(p))::BIGINT AS dropoffs,
         {_sum('amt')} AS pickup_revenue
  FROM r GROUP BY pickup_month, location_id
)
SELECT g.pickup_month, g.location_id, a.zone, a.borough, g.pickups, g.dropoffs, g.pickup_revenue
FROM g LEFT JOIN attrs a ON a.locationid = g.location_id
"""


def _flow_sql(attr: str, a: str, b: str, with_distance: bool) -> str:
    dist = f", {_mean('v.trip_distance')} AS avg_distance" if with_distance else ""
    return BASE + f"""
SELECT v.pickup_month AS month, p.{attr} AS {a}, d.{attr} AS {b}, count(*) AS trips,
       {_sum('v.total_amount')} AS revenue{dist}
FROM valid v LEFT JOIN attrs p ON p.locationid = v.pulocationid LEFT JOIN attrs d ON d.locationid = v.dolocationid
GROUP BY ALL
"""


BOROUGH_FLOW_MATRIX_SQL = _flow_sql("borough", "pickup_borough", "dropoff_borough", True)
SERVICE_ZONE_FLOWS_SQL = _flow_sql("service_zone", "pickup_service", "dropoff_service", False)

REVENUE_ROLLUP_BOROUGH_ZONE_SQL = BASE + f"""
, j AS (SELECT v.pickup_month, a.borough, a.zone, v.total_amount FROM valid v LEFT JOIN attrs a ON a.locationid = v.pulocationid)
SELECT pickup_month, 'zone' AS level, borough, zone, count(*) AS trips, {_sum('total_amount')} AS revenue FROM j GROUP BY pickup_month, borough, zone
UNION ALL
SELECT pickup_month, 'borough', borough, NULL, count(*), {_sum('total_amount')} FROM j GROUP BY pickup_month, borough
UNION ALL
SELECT pickup_month, 'all', NULL, NULL, count(*), {_sum('total_amount')} FROM j GROUP BY pickup_month
"""

HOURLY_SPEED_PROFILE_SQL = BASE + """
SELECT a.borough, CAST(hour(v.pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       sum(v.trip_distance) / (sum(v.trip_duration_minutes) / 60) AS mph,
       median(v.trip_distance / (v.trip_duration_minutes / 60)) AS median_mph
FROM valid v LEFT JOIN attrs a ON a.locationid = v.pulocationid
WHERE v.trip_duration_minutes > 0 AND v.trip_distance > 0 AND NOT isnan(v.trip_distance)
GROUP BY ALL
"""

TIP_RATE_BY_PICKUP_ZONE_SQL = BASE + f"""
SELECT PULocationID, count(*) AS card_trips, {_sum('tip_amount')} AS tip_total, {_sum('fare_amount')} AS fare_total,
       {_sum('tip_amount')} / {_sum('fare_amount')} AS tip_rate,
       median(100 * tip_amount / fare_amount) AS median_tip_pct
FROM bv WHERE is_valid_record AND payment_type = 1 AND fare_amount > 0 AND NOT isnan(fare_amount)
GROUP BY PULocationID
"""

HOURLY_DEMAND_PROFILE_SQL = BASE + """
, days AS (
  SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(count(*) AS INTEGER) AS days
  FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS d) GROUP BY 1
), slots AS (SELECT weekday, days, CAST(h AS INTEGER) AS hour FROM days, range(24) t(h))
, agg AS (
  SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
         count(*) AS trips, avg(trip_duration_minutes) AS avg_duration_minutes
  FROM valid WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
)
SELECT s.weekday, s.hour, coalesce(a.trips, 0) AS trips, s.days, coalesce(a.trips, 0) / s.days AS avg_trips_per_day,
       a.avg_duration_minutes
FROM slots s LEFT JOIN agg a USING (weekday, hour)
"""

DAILY_ZONE_PICKUPS_SQL = BASE + f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pulocationid, count(*) AS trips, {_sum('total_amount')} AS revenue
FROM valid GROUP BY ALL
"""

ROLLING_7DAY_ZONE_PICKUPS_SQL = BASE + """
, daily AS (
  SELECT pulocationid, CAST(pickup_datetime AS DATE) AS day, count(*) AS n
  FROM valid WHERE pulocationid IS NOT NULL GROUP BY ALL
), zones AS (SELECT DISTINCT pulocationid FROM daily)
, dates AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS pickup_date)
SELECT z.pulocationid, t.pickup_date,
       coalesce(sum(d.n) FILTER (WHERE d.day = t.pickup_date), 0) AS trips_day,
       coalesce(sum(d.n), 0) AS trips_7d
FROM zones z CROSS JOIN dates t
LEFT JOIN daily d ON d.pulocationid = z.pulocationid AND d.day BETWEEN t.pickup_date - 6 AND t.pickup_date
GROUP BY z.pulocationid, t.pickup_date
"""

ZONE_MONTH_OVER_MONTH_SQL = BASE + """
, c AS (
  SELECT pulocationid, pickup_month AS month, count(*) AS trips FROM valid
  WHERE pulocationid IS NOT NULL AND pickup_month BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-12-01'
  GROUP BY ALL
), months AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month)
, g AS (
  SELECT z.pulocationid, m.month, coalesce(c.trips, 0) AS trips
  FROM (SELECT DISTINCT pulocationid FROM c) z CROSS JOIN months m
  LEFT JOIN c ON c.pulocationid = z.pulocationid AND c.month = m.month
)
SELECT pulocationid, month, trips, lag(trips) OVER (PARTITION BY pulocationid ORDER BY month) AS prev_trips,
       trips - lag(trips) OVER (PARTITION BY pulocationid ORDER BY month) AS change,
       CASE WHEN lag(trips) OVER (PARTITION BY pulocationid ORDER BY month) <> 0
            THEN (trips - lag(trips) OVER (PARTITION BY pulocationid ORDER BY month))
                 / lag(trips) OVER (PARTITION BY pulocationid ORDER BY month) END AS pct_change
FROM g
"""

TOP_ZONE_PAIRS_PER_MONTH_SQL = LAYERS_SQL + GOLD_BODY + """
SELECT month, rank, pickup_zone, dropoff_zone, trip_count, total_revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, total_revenue DESC NULLS LAST,
                 pickup_zone NULLS FIRST, dropoff_zone NULLS FIRST) AS INTEGER) AS rank
  FROM gold) WHERE rank <= 10
"""

ZONE_REVENUE_RANK_SQL = LAYERS_SQL + GOLD_BODY + f"""
, z AS (SELECT month, pickup_zone, sum(trip_count)::BIGINT AS trips, {_sum('total_revenue')} AS revenue FROM gold GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank FROM z
"""

INVALID_TRIP_QUARANTINE_SQL = LAYERS_SQL + """
SELECT trip_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount, pulocationid, dolocationid,
  CASE WHEN pickup_datetime IS NULL THEN 'pickup_null' WHEN dropoff_datetime IS NULL THEN 'dropoff_null'
       WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
       WHEN trip_distance < 0 THEN 'negative_distance' ELSE 'negative_amount' END AS reason
FROM silver WHERE NOT is_valid_record
"""

ORPHAN_LOCATION_REPORT_SQL = LAYERS_SQL + """
, r AS (SELECT 'pickup' AS role, pulocationid AS location_id, is_valid_record FROM silver
        UNION ALL SELECT 'dropoff', dolocationid, is_valid_record FROM silver)
SELECT role, location_id, count(*) AS trip_count, count(*) FILTER (WHERE is_valid_record) AS valid_trip_count
FROM r WHERE location_id IS NULL OR location_id NOT IN (SELECT locationid FROM lk WHERE locationid IS NOT NULL)
GROUP BY ALL
"""

LOOKUP_KEY_CONFLICTS_SQL = LAYERS_SQL + """
SELECT 'id_with_many_rows' AS kind, CAST(locationid AS VARCHAR) AS subject, count(*) AS n,
       list_sort(list(DISTINCT zone) FILTER (WHERE zone IS NOT NULL)) AS members
FROM lk WHERE locationid IS NOT NULL GROUP BY locationid HAVING count(*) > 1
UNION ALL
SELECT 'name_with_many_ids', zone, count(DISTINCT locationid),
       list_transform(list_sort(list(DISTINCT locationid)), lambda x: CAST(x AS VARCHAR))
FROM lk WHERE zone IS NOT NULL AND locationid IS NOT NULL GROUP BY zone HAVING count(DISTINCT locationid) > 1
"""

QUALITY_BY_MONTH_SQL = LAYERS_SQL + """
SELECT pickup_month, count(*) AS trips,
  count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS invalid_time,
  count(*) FILTER (WHERE trip_distance < 0 OR total_amount < 0) AS negative_values,
  count(*) FILTER (WHERE pulocationid IS NULL OR pulocationid NOT IN (SELECT locationid FROM lk WHERE locationid IS NOT NULL)) AS missing_pickup_lookup,
  count(*) FILTER (WHERE NOT is_valid_record) AS invalid,
  count(*) FILTER (WHERE NOT is_valid_record) / count(*) AS invalid_share
FROM silver GROUP BY pickup_month
"""


def _dec(c: str) -> str:
    return f"coalesce(CAST({c} AS DECIMAL(18,2)), 0)"


_COMPONENTS = " + ".join(
    _dec(c)
    for c in [
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "airport_fee",
        "cbd_congestion_fee",
    ]
)

FARE_COMPONENT_MISMATCH_SQL = LAYERS_SQL + f"""
SELECT raw_trip_id, source_file, total_amount, CAST(cs AS DOUBLE) AS components_sum,
       CAST(CAST(total_amount AS DECIMAL(18,2)) - cs AS DOUBLE) AS difference
FROM (SELECT *, {_COMPONENTS} AS cs FROM bronze WHERE total_amount IS NOT NULL)
WHERE abs(CAST(total_amount AS DECIMAL(18,2)) - cs) > 0.01
"""

FARE_OUTLIER_TRIPS_SQL = BASE + """
, b AS (
  SELECT trip_id, pulocationid, dolocationid, total_amount / trip_distance AS x FROM valid
  WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND trip_distance > 0 AND NOT isnan(trip_distance)
    AND total_amount IS NOT NULL
), m AS (
  SELECT pulocationid, dolocationid, median(x) AS med FROM b GROUP BY ALL HAVING count(*) >= 20
), dv AS (
  SELECT b.*, m.med, abs(b.x - m.med) AS dev FROM b JOIN m USING (pulocationid, dolocationid)
), mad AS (SELECT pulocationid, dolocationid, median(dev) AS mad FROM dv GROUP BY ALL)
SELECT trip_id, pulocationid, dolocationid, x AS amount_per_mile, med AS pair_median, mad AS pair_mad
FROM dv JOIN mad USING (pulocationid, dolocationid) WHERE mad > 0 AND dev > 5 * mad
"""

_FILE_MONTH = (
    "CASE WHEN regexp_matches({c}, '^yellow_tripdata_[0-9]{{4}}-[0-9]{{2}}') "
    "THEN try_strptime(substr({c}, 17, 7) || '-01', '%Y-%m-%d') END"
)

FILE_INGEST_AUDIT_SQL = LAYERS_SQL + f"""
, t AS (
  SELECT delivery_id, count(*) AS rows, min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
         count(*) FILTER (WHERE tpep_pickup_datetime < {_FILE_MONTH.format(c='source_file')}) AS late_rows
  FROM taxi_trips GROUP BY delivery_id
)
SELECT d.delivery_id, d.file_name,
  CASE WHEN NOT (d.entry_type = 'file' AND regexp_matches(d.file_name, '^yellow_tripdata_[^/]*\\.parquet$')) THEN 'not_a_trip_file'
       WHEN d.delivery_id NOT IN (SELECT delivery_id FROM first_delivery) THEN 'redelivery_ignored'
       WHEN coalesce(t.rows, 0) = 0 THEN 'empty' ELSE 'loaded' END AS disposition,
  coalesce(t.rows, 0) AS rows, t.min_pickup, t.max_pickup, coalesce(t.late_rows, 0) AS late_rows
FROM trip_deliveries d LEFT JOIN t USING (delivery_id)
"""

LAYER_ROW_RECONCILIATION_SQL = BASE + """
, raw_n AS (SELECT source_file, count(*) AS raw_rows FROM raw GROUP BY 1)
, ign AS (
  SELECT t.source_file, count(*) AS n FROM taxi_trips t
  JOIN trip_deliveries d ON d.delivery_id = t.delivery_id
  WHERE d.entry_type = 'file' AND regexp_matches(d.file_name, '^yellow_tripdata_[^/]*\\.parquet$')
    AND t.delivery_id NOT IN (SELECT delivery_id FROM first_delivery)
  GROUP BY 1
), b AS (SELECT source_file, count(*) AS bronze_rows, count(*) FILTER (WHERE is_valid_record) AS valid_rows FROM bv GROUP BY 1)
SELECT r.source_file, r.raw_rows, coalesce(b.bronze_rows, 0) AS bronze_rows, coalesce(b.bronze_rows, 0) AS silver_rows,
       coalesce(b.valid_rows, 0) AS valid_rows, r.raw_rows - coalesce(b.bronze_rows, 0) AS repeated_rows,
       coalesce(ign.n, 0) AS ignored_redelivery_rows
FROM raw_n r LEFT JOIN b USING (source_file) LEFT JOIN ign USING (source_file)
"""

LATE_ROW_REPORT_SQL = LAYERS_SQL + f"""
, f AS (
  SELECT source_file, {_FILE_MONTH.format(c='source_file')} AS file_month,
         date_trunc('month', tpep_pickup_datetime) AS pickup_month
  FROM bronze WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT source_file, file_month, pickup_month, count(*) AS rows,
       CAST((year(pickup_month) - year(file_month)) * 12 + month(pickup_month) - month(file_month) AS INTEGER) AS months_off
FROM f WHERE file_month IS NOT NULL AND pickup_month <> file_month GROUP BY ALL
"""

CROSS_FILE_DUPLICATE_TRIPS_SQL = LAYERS_SQL + f"""
SELECT trip_key, count(DISTINCT source_file) AS file_count, list_sort(list(DISTINCT source_file)) AS files,
       any_value(tpep_pickup_datetime) AS tpep_pickup_datetime, any_value(PULocationID) AS PULocationID,
       any_value(total_amount) AS total_amount
FROM (SELECT {_TRIP_KEY} AS trip_key, * FROM bronze)
GROUP BY trip_key HAVING count(DISTINCT source_file) >= 2
"""

RIDE_POOLING_POTENTIAL_SQL = BASE + f"""
, trips AS (SELECT DISTINCT ON ({_TRIP_KEY}) * FROM bv WHERE is_valid_record AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
, steps AS (
  SELECT *, coalesce(tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER w > INTERVAL 300 SECOND, true) AS apart
  FROM trips WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
)
, numbered AS (
  SELECT *, sum(apart::INT) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime ROWS UNBOUNDED PRECEDING) AS chain
  FROM steps
)
SELECT PULocationID, DOLocationID, sum(n)::BIGINT AS trips, sum(n // 2)::BIGINT AS pooled_pairs
FROM (SELECT PULocationID, DOLocationID, chain, count(*) AS n FROM numbered GROUP BY ALL) GROUP BY ALL
"""

TRIPS_IN_PROGRESS_HOURLY_SQL = (
    LAYERS_SQL
    + """
, parts AS (
  SELECT pickup_datetime AS s, dropoff_datetime AS e,
         unnest(generate_series(date_trunc('hour', pickup_datetime),
                                date_trunc('hour', dropoff_datetime - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM silver WHERE is_valid_record AND dropoff_datetime > pickup_datetime
),
driven AS (
  SELECT hour_start,
         sum(epoch_us(least(e, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour_start)))::DOUBLE / 60000000 AS trip_minutes
  FROM parts GROUP BY hour_start
),
counts AS (
  SELECT i.hour_start, i.at, count(*) AS n
  FROM (SELECT DISTINCT hour_start, greatest(s, hour_start) AS at FROM parts) i
  JOIN parts p ON p.hour_start = i.hour_start AND p.s <= i.at AND p.e > i.at
  GROUP BY i.hour_start, i.at
)
SELECT hour_start, max(n) AS peak_trips, any_value(trip_minutes) AS trip_minutes
FROM counts JOIN driven USING (hour_start) GROUP BY hour_start
"""
)

REPORT_SQL: dict[str, str] = {
    "monthly_trip_volume": MONTHLY_TRIP_VOLUME_SQL,
    "vendor_monthly_summary": VENDOR_MONTHLY_SUMMARY_SQL,
    "passenger_activity_monthly": PASSENGER_ACTIVITY_MONTHLY_SQL,
    "payment_mix_monthly": PAYMENT_MIX_MONTHLY_SQL,
    "payment_type_pivot": PAYMENT_TYPE_PIVOT_SQL,
    "surcharge_revenue_monthly": SURCHARGE_REVENUE_MONTHLY_SQL,
    "ride_pooling_potential": RIDE_POOLING_POTENTIAL_SQL,
    "trips_in_progress_hourly": TRIPS_IN_PROGRESS_HOURLY_SQL,
    "trip_duration_histogram": TRIP_DURATION_HISTOGRAM_SQL,
    "duration_percentiles_monthly": DURATION_PERCENTILES_MONTHLY_SQL,
    "zone_usage": ZONE_USAGE_SQL,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX_SQL,
    "service_zone_flows": SERVICE_ZONE_FLOWS_SQL,
    "revenue_rollup_borough_zone": REVENUE_ROLLUP_BOROUGH_ZONE_SQL,
    "hourly_speed_profile": HOURLY_SPEED_PROFILE_SQL,
    "tip_rate_by_pickup_zone": TIP_RATE_BY_PICKUP_ZONE_SQL,
    "hourly_demand_profile": HOURLY_DEMAND_PROFILE_SQL,
    "daily_zone_pickups": DAILY_ZONE_PICKUPS_SQL,
    "rolling_7day_zone_pickups": ROLLING_7DAY_ZONE_PICKUPS_SQL,
    "zone_month_over_month": ZONE_MONTH_OVER_MONTH_SQL,
    "top_zone_pairs_per_month": TOP_ZONE_PAIRS_PER_MONTH_SQL,
    "zone_revenue_rank": ZONE_REVENUE_RANK_SQL,
    "invalid_trip_quarantine": INVALID_TRIP_QUARANTINE_SQL,
    "orphan_location_report": ORPHAN_LOCATION_REPORT_SQL,
    "lookup_key_conflicts": LOOKUP_KEY_CONFLICTS_SQL,
    "quality_by_month": QUALITY_BY_MONTH_SQL,
    "fare_component_mismatch": FARE_COMPONENT_MISMATCH_SQL,
    "fare_outlier_trips": FARE_OUTLIER_TRIPS_SQL,
    "file_ingest_audit": FILE_INGEST_AUDIT_SQL,
    "layer_row_reconciliation": LAYER_ROW_RECONCILIATION_SQL,
    "late_row_report": LATE_ROW_REPORT_SQL,
    "cross_file_duplicate_trips": CROSS_FILE_DUPLICATE_TRIPS_SQL,
}
