"""Jobs for the analytic reports, audits and data-quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.jobs.inputs import TripTables
from cairn.plans import audit, pooling, progress, quality, reports
from cairn.plans.silver import valid_trips
from cairn.sources.tables import materialize


def _t(spark: SparkSession, tables_dir: str) -> TripTables:
    return TripTables(spark, tables_dir)


def monthly_trip_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, revenue, mean distance and mean duration per pickup month."""
    return reports.monthly_trip_volume(valid_trips(_t(spark, tables_dir).silver))


def vendor_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and month: trips, invalid rows, store-and-forward rows and valid revenue."""
    return reports.vendor_monthly_summary(_t(spark, tables_dir).bronze)


def passenger_activity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per month and the spread of party sizes."""
    return reports.passenger_activity_monthly(_t(spark, tables_dir).bronze)


def payment_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and tips per payment type and month."""
    return reports.payment_mix_monthly(_t(spark, tables_dir).bronze)


def payment_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly valid trips with one column per payment type."""
    return reports.payment_type_pivot(valid_trips(_t(spark, tables_dir).silver))


def surcharge_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of each surcharge and fee."""
    return reports.surcharge_revenue_monthly(_t(spark, tables_dir).bronze)


def trip_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trip durations in five-minute buckets per month."""
    return reports.trip_duration_histogram(valid_trips(_t(spark, tables_dir).silver))


def duration_percentiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of duration and distance per month."""
    return reports.duration_percentiles_monthly(valid_trips(_t(spark, tables_dir).silver))


def zone_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups, dropoffs and pickup revenue per zone and month."""
    t = _t(spark, tables_dir)
    return reports.zone_usage(valid_trips(t.silver), t.lookup)


def ride_pooling_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of zones: trips, and how many pairs of them could have shared a taxi."""
    return pooling.ride_pooling_potential(_t(spark, tables_dir).bronze)


def trips_in_progress_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the most trips in progress at once and the time driven."""
    return progress.trips_in_progress_hourly(valid_trips(_t(spark, tables_dir).silver))


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, revenue and mean distance between boroughs per month."""
    t = _t(spark, tables_dir)
    return reports.borough_flow_matrix(valid_trips(t.silver), t.lookup)


def service_zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips and revenue between service areas per month."""
    t = _t(spark, tables_dir)
    return reports.service_zone_flows(valid_trips(t.silver), t.lookup)


def revenue_rollup_borough_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue rolled up from zone to borough to all."""
    t = _t(spark, tables_dir)
    return reports.revenue_rollup_borough_zone(valid_trips(t.silver), t.lookup)


def hourly_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and median speed by pickup borough and hour."""
    t = _t(spark, tables_dir)
    return reports.hourly_speed_profile(valid_trips(t.silver), t.lookup)


def tip_rate_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tipping on card trips per pickup zone."""
    return reports.tip_rate_by_pickup_zone(_t(spark, tables_dir).bronze)


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average valid trips per day by weekday and hour."""
    return reports.hourly_demand_profile(valid_trips(_t(spark, tables_dir).silver))


def daily_zone_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pickups and revenue per day and pickup zone."""
    return reports.daily_zone_pickups(valid_trips(_t(spark, tables_dir).silver))


def rolling_7day_zone_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day pickups per zone for every day of the span."""
    return reports.rolling_7day_zone_pickups(valid_trips(_t(spark, tables_dir).silver))


def zone_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of valid pickups per zone."""
    return reports.zone_month_over_month(valid_trips(_t(spark, tables_dir).silver))


def top_zone_pairs_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest zone pairs of each month."""
    return reports.top_zone_pairs_per_month(_t(spark, tables_dir).gold)


def zone_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones ranked by monthly revenue."""
    return reports.zone_revenue_rank(_t(spark, tables_dir).gold)


def invalid_trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid silver trips with their first broken rule, written to their own table."""
    return materialize(reports.invalid_trip_quarantine(_t(spark, tables_dir).silver), spark, "quarantine")


def orphan_location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose zone id has no lookup entry, per role and id."""
    t = _t(spark, tables_dir)
    return reports.orphan_location_report(t.silver, t.lookup)


def lookup_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup ids with several rows and zone names shared by several ids."""
    return reports.lookup_key_conflicts(_t(spark, tables_dir).lookup)


def quality_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts per pickup month."""
    t = _t(spark, tables_dir)
    return reports.quality_by_month(quality.counts_by(t.silver, t.lookup, ["pickup_month"]))


def fare_component_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose total differs from its components by more than a cent."""
    return reports.fare_component_mismatch(_t(spark, tables_dir).bronze)


def fare_outlier_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips with an amount per mile far from their zone pair's median."""
    return reports.fare_outlier_trips(valid_trips(_t(spark, tables_dir).silver))


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per queue delivery."""
    t = _t(spark, tables_dir)
    return audit.file_ingest_audit(t.deliveries, t.trips)


def layer_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per source file across raw, bronze, silver and valid rows."""
    t = _t(spark, tables_dir)
    return audit.layer_row_reconciliation(t.deliveries, t.trips, t.bronze, t.sums)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup lies outside their file's month, per file and month."""
    return audit.late_row_report(_t(spark, tables_dir).bronze)


def cross_file_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips delivered in more than one file."""
    return audit.cross_file_duplicate_trips(_t(spark, tables_dir).bronze)
