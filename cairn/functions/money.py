"""Exact sums and means of fixed-scale decimal values held in doubles.

Money and distances are stored as doubles with two decimals. Summing doubles
makes the last digits depend on the order of addition, and so on partitioning.
Here each value is converted to an exact decimal at its scale first, so sums are
exact and independent of how the data is split, and rounding happens once.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MONEY_SCALE = 2


def _is_finite(d: Column) -> Column:
    return ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def to_units(c: Column, scale: int = MONEY_SCALE) -> Column:
    """The value as an exact decimal with ``scale`` places.

    NULL for NaN, infinity and values too large for the decimal (28 digits).
    """
    d = c.cast("double")
    return F.when(_is_finite(d), d.try_cast(f"decimal(28,{scale})"))


def sum_parts(c: Column, scale: int = MONEY_SCALE) -> Column:
    """The state of an exact sum, which can be stored and merged: a struct of units, wide and n.

    ``units`` is the exact sum of the values that a decimal holds, ``wide`` the plain sum of the
    others (NaN, infinite and very large ones), and ``n`` the number of non-NULL values.
    """
    d = c.cast("double")
    units = to_units(d, scale)
    return F.struct(F.sum(units).alias("units"), F.sum(F.when(units.isNull(), d)).alias("wide"), F.count(d).alias("n"))


def merge_parts(parts: Column, over: WindowSpec | None = None) -> Column:
    """One state from the states of several ``sum_parts``: those of a group, or those in the window ``over``."""
    sums = {name: F.sum(parts[name]) for name in ("units", "wide", "n")}
    return F.struct(*[(s if over is None else s.over(over)).alias(name) for name, s in sums.items()])


def parts_total(parts: Column) -> Column:
    """The sum as a double; NULL when there were no values.

    Exact, unless a value fits no decimal: such values enter as in ordinary addition, so NaN
    and infinity carry through.
    """
    units = parts["units"].cast("double")
    return F.when(parts["wide"].isNull(), units).otherwise(F.coalesce(units, F.lit(0.0)) + parts["wide"])


def parts_mean(parts: Column, scale: int = MONEY_SCALE) -> Column:
    """The mean, rounded once, half away from zero; NULL when there were no values."""
    exact = round_half_away(parts["units"], parts["n"], scale)
    return F.when(parts["wide"].isNull(), exact).otherwise(F.try_divide(parts_total(parts), parts["n"]))


def exact_sum(c: Column, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of the non-NULL values, as ``parts_total`` gives it."""
    return parts_total(sum_parts(c, scale))


def round_half_away(units_sum: Column, n: Column, scale: int = MONEY_SCALE) -> Column:
    """``units_sum / n`` rounded half away from zero to ``scale`` places, as a double.

    ``units_sum`` is an exact decimal with ``scale`` places and ``n`` a count, so
    the quotient is computed in integers: no floating-point error decides a tie.
    """
    factor = 10**scale
    whole = (units_sum * F.lit(factor)).cast("decimal(38,0)")
    num = F.abs(whole) * F.lit(2) + n.cast("decimal(38,0)")
    den = n.cast("decimal(38,0)") * F.lit(2)
    q = ((num - num % den) / den).cast("decimal(38,0)")
    rounded = F.when(whole < 0, -q).otherwise(q)
    return F.when(n > 0, rounded.cast("double") / F.lit(float(factor)))


def rounded_exact_mean(c: Column, scale: int = MONEY_SCALE) -> Column:
    """Exact mean of the non-NULL values, as ``parts_mean`` gives it."""
    return parts_mean(sum_parts(c, scale), scale)
