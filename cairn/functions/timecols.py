"""Time columns on wall-clock timestamps (``timestamp_ntz``).

Trip times are local wall-clock readings with no zone, so every derivation here
is zone-free and gives the same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, the fraction of a second cut off (floor)."""
    us = epoch_micros(ts)
    return ((us - F.pmod(us, F.lit(_MICROS))) / F.lit(_MICROS)).cast("long")


def duration_minutes(start: Column, end: Column) -> Column:
    """Signed minutes between two times, each cut to whole seconds first.

    00.900 to 01.100 is one second. NULL when either end is NULL; not rounded.
    """
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(60.0)


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's calendar month, as ``timestamp_ntz``."""
    return F.trunc(ts.cast("timestamp_ntz").cast("date"), "month").cast("timestamp_ntz")


def wall_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return ts.cast("timestamp_ntz").cast("date")


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of a wall-clock timestamp."""
    return F.hour(ts.cast("timestamp_ntz"))


def iso_weekday(ts: Column) -> Column:
    """Weekday 1 = Monday to 7 = Sunday."""
    return F.pmod(F.dayofweek(ts.cast("timestamp_ntz")) + F.lit(5), F.lit(7)) + F.lit(1)
