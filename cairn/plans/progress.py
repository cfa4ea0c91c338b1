"""How many trips are in progress at once: an exact sweep over their starts and ends.

Each trip adds one at its start and takes one away at its end. Changes are first added up per
instant, then per minute and per hour, and running totals are carried from the coarse slices into
the finer ones. So a window sees the hours of the whole span, the minutes of one hour or the
instants of one minute, but never all trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.timecols import epoch_micros

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _slice(at: Column, size: int) -> Column:
    """Start of the time slice that an instant (in microseconds) is in."""
    return at - F.pmod(at, F.lit(size))


def _carried(changes: DataFrame, time: str, within: str | None = None) -> DataFrame:
    """Adds ``before``: the sum of the changes in earlier rows (of the same ``within`` slice, if given)."""
    window = (Window.partitionBy(within) if within else Window.partitionBy()).orderBy(time)
    earlier = F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return changes.withColumn("before", F.coalesce(earlier, F.lit(0)))


def trips_in_progress_hourly(valid: DataFrame) -> DataFrame:
    """Per clock hour with a trip in progress: hour_start, peak_trips and trip_minutes.

    A trip is in progress from its pickup, included, to its dropoff, excluded; with equal times it
    never is. ``peak_trips`` is the largest number in progress at one instant of the hour, and
    ``trip_minutes`` the time driven within it, summed over trips. Hours that a long trip only
    passes through have a row, too. No trips give no rows.
    """
    start, end = epoch_micros(F.col("pickup_datetime")), epoch_micros(F.col("dropoff_datetime"))
    ends = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    events = valid.where("dropoff_datetime > pickup_datetime").select(F.explode(ends).alias("e")).select("e.*")
    instants = events.groupBy("at").agg(F.sum("change").alias("change")).withColumn("minute", _slice(F.col("at"), MINUTE))
    minutes = instants.groupBy("minute").agg(F.sum("change").alias("change")).withColumn("hour", _slice(F.col("minute"), HOUR))
    left = F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("at"))).alias("rest")
    hours = instants.withColumn("hour", _slice(F.col("at"), HOUR)).groupBy("hour").agg(F.sum("change").alias("change"), F.min("at").alias("first"), left)
    hours = _carried(hours, "hour").withColumn("next_hour", F.lead("hour").over(Window.partitionBy().orderBy("hour")))

    # Each hour's highest count after an instant with a change, from the counts carried into its minutes.
    into_minute = _carried(minutes, "minute", "hour").select("minute", F.col("before").alias("in_hour"))
    so_far = _carried(instants, "at", "minute").join(into_minute, "minute").withColumn("hour", _slice(F.col("minute"), HOUR))
    tops = so_far.groupBy("hour").agg(F.max(F.col("in_hour") + F.col("before") + F.col("change")).alias("top"))
    with_top = hours.join(tops, "hour")
    at_start = F.when(F.col("first") > F.col("hour"), F.col("before")).otherwise(F.lit(0))
    busy = with_top.select("hour", F.greatest(at_start, F.col("before") + F.col("top")).alias("peak"), (F.col("before") * HOUR + F.col("rest")).alias("driven"))

    # Hours without a start or an end, between two that have one.
    running = F.col("before") + F.col("change")
    passed = hours.where((running > 0) & (F.col("next_hour") > F.col("hour") + HOUR))
    between = passed.select(F.explode(F.sequence(F.col("hour") + HOUR, F.col("next_hour") - HOUR, F.lit(HOUR))).alias("hour"), running.alias("peak"), (running * HOUR).alias("driven"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return busy.unionByName(between).where("driven > 0").select(
        F.timestamp_add("MICROSECOND", "hour", epoch).alias("hour_start"),
        F.col("peak").cast("long").alias("peak_trips"),
        (F.col("driven") / F.lit(float(MINUTE))).alias("trip_minutes"),
    )
