"""Analytic reports over the silver and gold layers.

Every report aggregates with map-side partial aggregation before its shuffle,
and joins the zone lookup only after the trips are reduced to one row per id
(or id pair), so the trip rows never pass through a join. Money is summed
exactly on its two-decimal values (see ``cairn.functions.money``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.money import exact_sum, merge_parts, parts_total, sum_parts, to_units
from cairn.functions.timecols import hour_of_day, iso_weekday, month_start, wall_date
from cairn.operators.lookups import bounded_broadcast, canonical_rows, join_null_safe
from cairn.operators.quantiles import median, nearest_rank
from cairn.plans.silver import invalid_reason, is_valid

SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2024, 12, 31)


def zone_attributes(lookup: DataFrame) -> DataFrame:
    """One row per id: zone, borough and service area of its row with the smallest zone."""
    return canonical_rows(lookup, "locationid", "zone", ["zone", "borough", "service_zone"])


def exact_mean(c: Column) -> Column:
    """Mean of the non-NULL, non-NaN values, from an exact sum; not rounded."""
    known = F.when(~F.isnan(c.cast("double")), c)
    return F.try_divide(exact_sum(known), F.count(known))


def duration_seconds(c: Column) -> Column:
    """Whole seconds of a duration given in minutes (durations are whole seconds)."""
    return F.round(c * F.lit(60.0)).cast("long")


def mean_duration(c: Column) -> Column:
    """Mean of durations in minutes, computed from exact whole seconds."""
    secs = duration_seconds(c)
    return F.try_divide(F.sum(secs).cast("double"), F.count(secs) * F.lit(60.0))


def bronze_validity(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``pickup_month`` and ``is_valid_record`` as silver defines them."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return bronze.select(
        "*",
        month_start(p).alias("pickup_month"),
        is_valid(p, d, F.col("trip_distance"), F.col("total_amount")).alias("is_valid_record"),
    )


# ---------------------------------------------------------------- monthly volumes


def monthly_trip_volume(valid: DataFrame) -> DataFrame:
    """Valid trips, revenue, mean distance and mean duration per pickup month."""
    return valid.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        exact_mean(F.col("trip_distance")).alias("avg_distance"),
        mean_duration(F.col("trip_duration_minutes")).alias("avg_duration_minutes"),
    )


def vendor_monthly_summary(bronze: DataFrame) -> DataFrame:
    """Per vendor and month: trips, invalid rows, store-and-forward rows, valid revenue."""
    b = bronze_validity(bronze)
    flag = F.upper(F.trim(F.col("store_and_fwd_flag"))) == F.lit("Y")
    return b.groupBy("pickup_month", "VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(~F.col("is_valid_record")).alias("invalid"),
        F.count_if(flag).alias("store_forward"),
        exact_sum(F.when(F.col("is_valid_record"), F.col("total_amount"))).alias("valid_revenue"),
    )


def passenger_activity_monthly(bronze: DataFrame) -> DataFrame:
    """Per month and party size: trips, passengers and the share of the month's trips."""
    b = bronze_validity(bronze).where(F.col("is_valid_record"))
    agg = b.groupBy("pickup_month", "passenger_count").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").alias("passengers")
    )
    month_total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return agg.withColumn("share_of_month", F.col("trips") / month_total)


def payment_mix_monthly(bronze: DataFrame) -> DataFrame:
    """Per payment type and month: trips, revenue, tips and tips over fares."""
    b = bronze_validity(bronze).where(F.col("is_valid_record"))
    agg = b.groupBy("pickup_month", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        exact_sum(F.col("tip_amount")).alias("tips"),
        exact_sum(F.col("fare_amount")).alias("_fares"),
    )
    rate = F.when(F.col("_fares") != 0, F.col("tips") / F.col("_fares"))
    return agg.withColumn("tip_rate", rate).drop("_fares")


def payment_type_pivot(valid: DataFrame) -> DataFrame:
    """Monthly valid trips with one column per payment type 0-5, other and NULL."""
    pt = F.col("payment_type")
    cols = [F.count_if(pt == F.lit(k)).alias(f"type_{k}") for k in range(6)]
    cols.append(F.count_if(pt.isNotNull() & ~pt.between(0, 5)).alias("type_other"))
    cols.append(F.count_if(pt.isNull()).alias("type_null"))
    return valid.groupBy("pickup_month").agg(*cols)


def surcharge_revenue_monthly(bronze: DataFrame) -> DataFrame:
    """Monthly totals of each surcharge and fee, and rows lacking the mid-span fee."""
    b = bronze_validity(bronze).where(F.col("is_valid_record"))
    return b.groupBy("pickup_month").agg(
        exact_sum(F.col("extra")).alias("extra_total"),
        exact_sum(F.col("mta_tax")).alias("mta_tax_total"),
        exact_sum(F.col("improvement_surcharge")).alias("improvement_total"),
        exact_sum(F.col("congestion_surcharge")).alias("congestion_total"),
        exact_sum(F.col("airport_fee")).alias("airport_fee_total"),
        exact_sum(F.col("cbd_congestion_fee")).alias("cbd_fee_total"),
        F.count_if(F.col("cbd_congestion_fee").isNull()).alias("cbd_missing"),
    )


def trip_duration_histogram(valid: DataFrame, width: int = 5, last: int = 120) -> DataFrame:
    """Valid trips per month in ``width``-minute duration buckets; ``last`` collects the tail."""
    bucket = F.least(
        (F.floor(F.col("trip_duration_minutes") / F.lit(width)) * F.lit(width)), F.lit(last)
    ).cast("int")
    agg = valid.groupBy("pickup_month", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("trips"))
    return agg.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_month")))


def duration_percentiles_monthly(valid: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of duration and distance per month."""
    n = valid.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("n"))
    dur = nearest_rank(valid, ["pickup_month"], "trip_duration_minutes", {"duration_p50": 50, "duration_p90": 90})
    dist = nearest_rank(valid, ["pickup_month"], "trip_distance", {"distance_p50": 50, "distance_p90": 90})
    return (
        join_null_safe(join_null_safe(n, dur, ["pickup_month"]), dist, ["pickup_month"])
        .select("pickup_month", "n", "duration_p50", "duration_p90", "distance_p50", "distance_p90")
    )


# ---------------------------------------------------------------- zones and flows


def zone_usage(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pickups, dropoffs and pickup revenue per zone id and month, with zone names.

    Each trip is emitted once per role; a trip inside one zone counts in both.
    """
    roles = valid.select(
        "pickup_month",
        F.explode(
            F.array(
                F.struct(F.col("pulocationid").alias("id"), F.lit(1).alias("p"), F.col("total_amount").alias("amt")),
                F.struct(F.col("dolocationid").alias("id"), F.lit(0).alias("p"), F.lit(None).cast("double").alias("amt")),
            )
        ).alias("r"),
    )
    agg = roles.groupBy("pickup_month", F.col("r.id").alias("location_id")).agg(
        F.sum(F.col("r.p")).cast("long").alias("pickups"),
        F.count(F.lit(1)).cast("long").alias("_all"),
        exact_sum(F.col("r.amt")).alias("pickup_revenue"),
    )
    agg = agg.withColumn("dropoffs", F.col("_all") - F.col("pickups")).drop("_all")
    attrs = zone_attributes(lookup).select(F.col("locationid").alias("location_id"), "zone", "borough")
    return agg.join(attrs, "location_id", "left").select(
        "pickup_month", "location_id", "zone", "borough", "pickups", "dropoffs", "pickup_revenue"
    )


def _pair_partials(valid: DataFrame) -> DataFrame:
    d = F.col("trip_distance")
    return valid.groupBy("pickup_month", "pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("n"),
        sum_parts(F.col("total_amount")).alias("rev"),
        sum_parts(F.when(~F.isnan(d), d)).alias("dist"),
    )


def _flows(valid: DataFrame, lookup: DataFrame, attr: str, names: tuple[str, str]) -> DataFrame:
    attrs = zone_attributes(lookup).select("locationid", attr)
    parts = _pair_partials(valid)
    pu = attrs.select(F.col("locationid").alias("_pu"), F.col(attr).alias(names[0]))
    do = attrs.select(F.col("locationid").alias("_do"), F.col(attr).alias(names[1]))
    j = parts.join(pu, F.col("pulocationid") == F.col("_pu"), "left").join(
        do, F.col("dolocationid") == F.col("_do"), "left"
    )
    return j.groupBy(F.col("pickup_month").alias("month"), *names).agg(
        F.sum("n").cast("long").alias("trips"),
        parts_total(merge_parts(F.col("rev"))).alias("revenue"),
        F.try_divide(parts_total(merge_parts(F.col("dist"))), F.sum("dist.n")).alias("avg_distance"),
    )


def borough_flow_matrix(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Valid trips, revenue and mean distance per month between pickup and dropoff boroughs."""
    return _flows(valid, lookup, "borough", ("pickup_borough", "dropoff_borough"))


def service_zone_flows(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Valid trips and revenue per month between pickup and dropoff service areas."""
    return _flows(valid, lookup, "service_zone", ("pickup_service", "dropoff_service")).drop("avg_distance")


def revenue_rollup_borough_zone(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly revenue at zone, borough and all levels, in one table (a rollup)."""
    parts = valid.groupBy("pickup_month", "pulocationid").agg(
        F.count(F.lit(1)).alias("n"), sum_parts(F.col("total_amount")).alias("rev")
    )
    attrs = zone_attributes(lookup).select(F.col("locationid").alias("_id"), "borough", "zone")
    j = parts.join(attrs, F.col("pulocationid") == F.col("_id"), "left")
    rolled = j.rollup("pickup_month", "borough", "zone").agg(
        F.sum("n").cast("long").alias("trips"),
        parts_total(merge_parts(F.col("rev"))).alias("revenue"),
        F.grouping_id("pickup_month", "borough", "zone").alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "borough").when(F.col("_gid") == 3, "all")
    return (
        rolled.where(F.col("_gid").isin(0, 1, 3))
        .select("pickup_month", level.alias("level"), "borough", "zone", "trips", "revenue")
    )


def hourly_speed_profile(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Average and median speed of valid trips by pickup borough and hour of day."""
    d = F.col("trip_distance")
    moving = valid.where((F.col("trip_duration_minutes") > 0) & (d > 0) & ~F.isnan(d))
    attrs = bounded_broadcast(zone_attributes(lookup).select(F.col("locationid").alias("_id"), "borough"))
    trips = moving.join(attrs, F.col("pulocationid") == F.col("_id"), "left").select(
        "borough",
        hour_of_day(F.col("pickup_datetime")).alias("hour"),
        d.alias("dist"),
        F.col("trip_duration_minutes").alias("dur"),
        (d / (F.col("trip_duration_minutes") / F.lit(60.0))).alias("speed"),
    )
    totals = trips.groupBy("borough", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        (exact_sum(F.col("dist")) / (F.sum(duration_seconds(F.col("dur"))) / F.lit(3600.0))).alias(
            "mph"
        ),
    )
    med = median(trips, ["borough", "hour"], "speed", "median_mph").drop("median_mph_n")
    return join_null_safe(totals, med, ["borough", "hour"]).select("borough", "hour", "trips", "mph", "median_mph")


def tip_rate_by_pickup_zone(bronze: DataFrame) -> DataFrame:
    """Tipping on card trips per pickup zone: totals, overall rate and median tip percentage."""
    fare = F.col("fare_amount")
    card = bronze_validity(bronze).where(
        F.col("is_valid_record") & (F.col("payment_type") == 1) & (fare > 0) & ~F.isnan(fare)
    )
    totals = card.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("card_trips"),
        exact_sum(F.col("tip_amount")).alias("tip_total"),
        exact_sum(fare).alias("fare_total"),
    )
    pct = card.select("PULocationID", (F.lit(100.0) * F.col("tip_amount") / fare).alias("pct"))
    med = median(pct, ["PULocationID"], "pct", "median_tip_pct").drop("median_tip_pct_n")
    return join_null_safe(totals, med, ["PULocationID"]).select(
        "PULocationID",
        "card_trips",
        "tip_total",
        "fare_total",
        (F.col("tip_total") / F.col("fare_total")).alias("tip_rate"),
        "median_tip_pct",
    )


# ---------------------------------------------------------------- calendar views


def _span_dates(start: dt.date, end: dt.date) -> Column:
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def hourly_demand_profile(valid: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Average valid trips per day for each weekday and hour, with mean duration; all 168 slots."""
    p = F.col("pickup_datetime")
    in_span = valid.where((wall_date(p) >= F.lit(start)) & (wall_date(p) <= F.lit(end)))
    agg = in_span.groupBy(iso_weekday(p).alias("weekday"), hour_of_day(p).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        mean_duration(F.col("trip_duration_minutes")).alias("avg_duration_minutes"),
    )
    spark = valid.sparkSession
    days = (
        spark.range(1)
        .select(F.explode(_span_dates(start, end)).alias("d"))
        .groupBy(iso_weekday(F.col("d").cast("timestamp_ntz")).alias("weekday"))
        .agg(F.count(F.lit(1)).cast("int").alias("days"))
    )
    slots = days.select("weekday", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return slots.join(agg, ["weekday", "hour"], "left").select(
        F.col("weekday").cast("int").alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        "days",
        (F.coalesce(F.col("trips"), F.lit(0)) / F.col("days")).alias("avg_trips_per_day"),
        "avg_duration_minutes",
    )


def daily_zone_pickups(valid: DataFrame) -> DataFrame:
    """Valid pickups and revenue per calendar day and pickup zone id."""
    return valid.groupBy(wall_date(F.col("pickup_datetime")).alias("pickup_date"), "pulocationid").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("revenue")
    )


def rolling_7day_zone_pickups(
    valid: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END, days: int = 7
) -> DataFrame:
    """Trailing ``days``-day pickup counts per zone for every date of the span, zeros included.

    Daily counts are spread forward over the dates whose window contains them
    (a range expansion of at most ``days`` rows per zone-day) and summed, so no
    window has to hold a zone's whole history.
    """
    p = F.col("pickup_datetime")
    ids = valid.where(F.col("pulocationid").isNotNull())
    daily = ids.groupBy("pulocationid", wall_date(p).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    lead_in = start - dt.timedelta(days=days - 1)
    recent = daily.where((F.col("day") >= F.lit(lead_in)) & (F.col("day") <= F.lit(end)))
    spread = recent.select(
        "pulocationid",
        "n",
        F.col("day"),
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("pickup_date"),
    )
    windowed = spread.groupBy("pulocationid", "pickup_date").agg(
        F.sum("n").alias("trips_7d"),
        F.sum(F.when(F.col("day") == F.col("pickup_date"), F.col("n"))).alias("trips_day"),
    )
    zones = daily.select("pulocationid").distinct()
    grid = zones.select("pulocationid", F.explode(_span_dates(start, end)).alias("pickup_date"))
    return grid.join(windowed, ["pulocationid", "pickup_date"], "left").select(
        "pulocationid",
        "pickup_date",
        F.coalesce(F.col("trips_day"), F.lit(0)).cast("long").alias("trips_day"),
        F.coalesce(F.col("trips_7d"), F.lit(0)).cast("long").alias("trips_7d"),
    )


def zone_month_over_month(valid: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Valid pickups per zone and month of the span, with the change from the previous month."""
    first = F.lit(dt.datetime(start.year, start.month, 1)).cast("timestamp_ntz")
    last = F.lit(dt.datetime(end.year, end.month, 1)).cast("timestamp_ntz")
    in_span = valid.where(
        F.col("pulocationid").isNotNull() & (F.col("pickup_month") >= first) & (F.col("pickup_month") <= last)
    )
    counts = in_span.groupBy("pulocationid", F.col("pickup_month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    grid = counts.select("pulocationid").distinct().select("pulocationid", F.explode(months).alias("month"))
    full = grid.join(counts, ["pulocationid", "month"], "left").withColumn(
        "trips", F.coalesce(F.col("trips"), F.lit(0)).cast("long")
    )
    prev = F.lag("trips").over(Window.partitionBy("pulocationid").orderBy("month"))
    out = full.withColumn("prev_trips", prev.cast("long"))
    change = F.col("trips") - F.col("prev_trips")
    return out.select(
        "pulocationid",
        "month",
        "trips",
        "prev_trips",
        change.alias("change"),
        F.when(F.col("prev_trips") != 0, change / F.col("prev_trips")).alias("pct_change"),
    )


# ---------------------------------------------------------------- rankings over gold


def top_zone_pairs_per_month(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest zone pairs of each month, ranked uniquely."""
    w = Window.partitionBy("month").orderBy(
        F.col("trip_count").desc(),
        F.col("total_revenue").desc_nulls_last(),
        F.col("pickup_zone").asc_nulls_first(),
        F.col("dropoff_zone").asc_nulls_first(),
    )
    ranked = gold.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int"), "pickup_zone", "dropoff_zone", "trip_count", "total_revenue"
    )


def zone_revenue_rank(gold: DataFrame) -> DataFrame:
    """Pickup zones ranked by monthly revenue; ties share a rank, NULL revenue ranks last."""
    per_zone = gold.groupBy("month", "pickup_zone").agg(
        F.sum("trip_count").cast("long").alias("trips"), exact_sum(F.col("total_revenue")).alias("revenue")
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last())
    return per_zone.withColumn("rank", F.rank().over(w).cast("int"))


# ---------------------------------------------------------------- data-quality views


def invalid_trip_quarantine(silver: DataFrame) -> DataFrame:
    """Every invalid silver trip with the first rule it breaks."""
    reason = invalid_reason(
        F.col("pickup_datetime"), F.col("dropoff_datetime"), F.col("trip_distance"), F.col("total_amount")
    )
    return silver.where(~F.col("is_valid_record")).select(
        "trip_id",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "total_amount",
        "pulocationid",
        "dolocationid",
        reason.alias("reason"),
    )


def orphan_location_report(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips whose pickup or dropoff id has no lookup row, per role and id."""
    roles = silver.select(
        F.col("is_valid_record"),
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pulocationid").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dolocationid").alias("location_id")),
            )
        ).alias("r"),
    )
    per_id = roles.groupBy(F.col("r.role").alias("role"), F.col("r.location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.count_if(F.col("is_valid_record")).alias("valid_trip_count")
    )
    known = lookup.where(F.col("locationid").isNotNull()).select(F.col("locationid").alias("location_id")).distinct()
    return per_id.join(known, "location_id", "left_anti").select("role", "location_id", "trip_count", "valid_trip_count")


def lookup_key_conflicts(lookup: DataFrame) -> DataFrame:
    """Lookup ids with several cleaned rows, and zone names shared by several ids."""
    ids = (
        lookup.where(F.col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("zone")).alias("members"))
        .where(F.col("n") > 1)
        .select(
            F.lit("id_with_many_rows").alias("kind"),
            F.col("locationid").cast("string").alias("subject"),
            F.col("n").cast("long").alias("n"),
            "members",
        )
    )
    names = (
        lookup.where(F.col("zone").isNotNull() & F.col("locationid").isNotNull())
        .groupBy("zone")
        .agg(F.array_sort(F.collect_set("locationid")).alias("_ids"))
        .where(F.size("_ids") > 1)
        .select(
            F.lit("name_with_many_ids").alias("kind"),
            F.col("zone").alias("subject"),
            F.size("_ids").cast("long").alias("n"),
            F.transform("_ids", lambda x: x.cast("string")).alias("members"),
        )
    )
    return ids.unionByName(names)


def quality_by_month(counts: DataFrame) -> DataFrame:
    """Quality counts per pickup month with the invalid share."""
    return counts.withColumn("invalid_share", F.col("invalid") / F.col("trips"))


def fare_component_mismatch(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose total differs from the sum of its components by more than a cent."""
    parts = [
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
    zero = F.lit(0).cast("decimal(20,2)")
    amounts = [F.col("total_amount"), *[F.coalesce(F.col(c), F.lit(0.0)) for c in parts]]
    # NaN, infinite and very large amounts fit no decimal; a row with one is compared in plain doubles.
    exact = reduce(and_, [to_units(a).isNotNull() for a in amounts])
    comp = reduce(add, [F.coalesce(to_units(a), zero) for a in amounts[1:]])
    plain = reduce(add, amounts[1:])
    components = F.when(exact, comp.cast("double")).otherwise(plain)
    difference = F.when(exact, (to_units(amounts[0]) - comp).cast("double")).otherwise(amounts[0] - plain)
    return (
        bronze.where(F.col("total_amount").isNotNull())
        .select("raw_trip_id", "source_file", "total_amount", components.alias("components_sum"), difference.alias("difference"))
        .where(F.abs("difference") > F.lit(0.01))
    )


def fare_outlier_trips(valid: DataFrame, min_trips: int = 20, k: float = 5.0) -> DataFrame:
    """Valid trips whose amount per mile is far (k median absolute deviations) from its pair's median."""
    d = F.col("trip_distance")
    base = valid.where(
        F.col("pulocationid").isNotNull()
        & F.col("dolocationid").isNotNull()
        & (d > 0)
        & ~F.isnan(d)
        & F.col("total_amount").isNotNull()
    ).select("trip_id", "pulocationid", "dolocationid", (F.col("total_amount") / d).alias("x"))
    pair = ["pulocationid", "dolocationid"]
    med = median(base, pair, "x", "pair_median").where(F.col("pair_median_n") >= min_trips).drop("pair_median_n").checkpoint()
    # One row per pair, worked out once: broadcast (size-checked) so trip rows are not shuffled by pair.
    dev = base.join(bounded_broadcast(med), pair, "inner").withColumn("dev", F.abs(F.col("x") - F.col("pair_median")))
    mad = median(dev, pair, "dev", "pair_mad").drop("pair_mad_n").checkpoint()
    scored = dev.join(bounded_broadcast(mad), pair, "inner")
    return scored.where((F.col("pair_mad") > 0) & (F.col("dev") > F.lit(k) * F.col("pair_mad"))).select(
        "trip_id", "pulocationid", "dolocationid", F.col("x").alias("amount_per_mile"), "pair_median", "pair_mad"
    )
