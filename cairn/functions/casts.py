"""Conversions that never raise: malformed input becomes NULL.

Spark runs with ANSI semantics, where a bad cast fails the whole job. Cleaning
raw text must instead keep going and mark the value as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int(c: Column) -> Column:
    """Text to int: a base-10 integer in int range, surrounding white space allowed.

    ``' 33 '`` gives 33; ``'x'``, ``'7.9'``, ``''`` and out-of-range text give NULL.
    Numbers are converted when they fit the int range.
    """
    return c.try_cast("int")


def fits_type(c: Column, source_type: str, target_type: str) -> Column:
    """True when a non-NULL value converts to ``target_type`` without loss of meaning.

    Text must parse; numbers must be finite where the target is integral and fit its
    range. Strings, timestamps and NaN always convert to string, timestamp and double.
    """
    if target_type in ("string",):
        return F.lit(True)
    if target_type == "double":
        return c.try_cast("double").isNotNull()
    if target_type == "timestamp":
        return c.try_cast("timestamp_ntz").isNotNull() | c.try_cast("timestamp").isNotNull()
    if target_type == "int":
        if source_type in ("double", "float"):
            d = c.cast("double")
            finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
            return finite & (d >= F.lit(-2147483648.0)) & (d <= F.lit(2147483647.0))
        return c.try_cast("int").isNotNull()
    return c.try_cast(target_type).isNotNull()
