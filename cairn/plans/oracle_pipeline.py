"""Reference SQL (DuckDB dialect) for the stored-layer jobs: refresh, incremental
silver and gold, the gold change set and the ingest-run log.

The incremental jobs must end exactly where a full rebuild ends, so their SQL
is the full-rebuild SQL; the change set compares gold over the files that
arrived by the cut-off with gold over all files.
"""

from __future__ import annotations

import re

from cairn.plans.oracle import GOLD_BODY, GOLD_ZONE_PAIR_METRICS_SQL, LAYERS_SQL, SILVER_TRIPS_SQL

CUTOFF = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

_CTE_NAMES = ["first_delivery", "raw", "bronze", "lk", "std", "silver", "gold"]


def _suffixed(sql: str, suffix: str) -> str:
    for name in _CTE_NAMES:
        sql = re.sub(rf"\b{name}\b", f"{name}{suffix}", sql)
    return sql


_BEFORE = _suffixed(
    (LAYERS_SQL + GOLD_BODY).replace(
        "WHERE t.delivery_id IN (SELECT delivery_id FROM first_delivery)",
        f"WHERE t.delivery_id IN (SELECT delivery_id FROM first_delivery WHERE arrived_at <= {CUTOFF})",
    ),
    "_b",
)
_AFTER = _suffixed(LAYERS_SQL + GOLD_BODY, "_a").replace("WITH first_delivery_a", ", first_delivery_a", 1)

GOLD_CHANGE_SET_SQL = _BEFORE + _AFTER + """
SELECT coalesce(a.gold_record_id, b.gold_record_id) AS gold_record_id,
       coalesce(a.month, b.month) AS month,
       CASE WHEN a.gold_record_id IS NOT NULL THEN a.pickup_zone ELSE b.pickup_zone END AS pickup_zone,
       CASE WHEN a.gold_record_id IS NOT NULL THEN a.dropoff_zone ELSE b.dropoff_zone END AS dropoff_zone,
       CASE WHEN b.gold_record_id IS NULL THEN 'added' WHEN a.gold_record_id IS NULL THEN 'removed'
            WHEN b.trip_count IS NOT DISTINCT FROM a.trip_count
             AND b.total_revenue IS NOT DISTINCT FROM a.total_revenue
             AND (b.avg_distance IS NOT DISTINCT FROM a.avg_distance OR (isnan(b.avg_distance) AND isnan(a.avg_distance)))
            THEN 'unchanged' ELSE 'changed' END AS change,
       b.trip_count AS trip_count_before, a.trip_count AS trip_count_after,
       b.total_revenue AS total_revenue_before, a.total_revenue AS total_revenue_after,
       b.avg_distance AS avg_distance_before, a.avg_distance AS avg_distance_after
FROM gold_b b FULL OUTER JOIN gold_a a ON a.gold_record_id = b.gold_record_id
"""

RUN_INGEST_LOG_SQL = LAYERS_SQL + """
, files AS (
  SELECT b.source_file, count(*) AS bronze_rows, any_value(f.arrived_at) AS arrived_at
  FROM bronze b JOIN first_delivery f ON f.file_name = b.source_file GROUP BY b.source_file
), assigned AS (
  SELECT f.*,
    (SELECT r.run_id FROM ingest_runs r WHERE r.outcome IN ('succeeded', 'stopped_after_data')
       AND r.requested_at >= f.arrived_at ORDER BY r.requested_at, r.run_id LIMIT 1) AS write_run,
    (SELECT r.run_id FROM ingest_runs r WHERE r.outcome = 'succeeded'
       AND r.requested_at >= f.arrived_at ORDER BY r.requested_at, r.run_id LIMIT 1) AS record_run
  FROM files f
)
SELECT r.run_id, r.requested_at, r.outcome,
       (SELECT count(*) FROM assigned a WHERE a.record_run = r.run_id) AS files_recorded,
       (SELECT coalesce(sum(a.bronze_rows), 0) FROM assigned a WHERE a.write_run = r.run_id)::BIGINT AS rows_added
FROM ingest_runs r
"""

PIPELINE_SQL: dict[str, str] = {
    "end_to_end_refresh": GOLD_ZONE_PAIR_METRICS_SQL,
    "gold_incremental_upsert": GOLD_ZONE_PAIR_METRICS_SQL,
    "silver_incremental_append": SILVER_TRIPS_SQL,
    "gold_change_set": GOLD_CHANGE_SET_SQL,
    "run_ingest_log": RUN_INGEST_LOG_SQL,
}
