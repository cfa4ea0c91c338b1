"""Ordinary least squares per group, from centred sufficient statistics.

Two aggregation passes: group means, then centred sums of squares and cross
products (the means, one row per group, join back to the rows). The normal
equations of a two-feature model are then solved in closed form per group. No
group's rows are ever collected; each pass is a map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ols_two_features(df: DataFrame, group: Sequence[str], x1: str, x2: str, y: str, min_n: int = 3) -> DataFrame:
    """Per group: n, intercept, coefficients b1 (of ``x1``), b2 (of ``x2``) and r2.

    Rows with a missing value don't count. Groups with fewer than ``min_n`` rows are left out; a singular design gives
    NULL coefficients.
    """
    sums = df.dropna(subset=[x1, x2, y]).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.covar_pop(x1, x1).alias("s11"),
        F.covar_pop(x2, x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"),
        F.covar_pop(y, y).alias("syy"),
    ).where(F.col("n") >= min_n)
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y"), F.when(det != 0, det))
    b2 = F.try_divide(F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y"), F.when(det != 0, det))
    fitted = sums.select(*group, "n", "m1", "m2", "my", "syy", "s1y", "s2y", b1.alias("b1"), b2.alias("b2"))
    explained = F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y")
    return fitted.select(
        *group,
        F.col("n").cast("long").alias("n"),
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1"),
        F.col("b2"),
        F.try_divide(F.col("syy") - explained, F.when(F.col("syy") != 0, F.col("syy"))).alias("_u"),
    ).select(*group, "n", "intercept", "b1", "b2", (F.lit(1.0) - F.col("_u")).alias("r2"))
