"""Reproducible Bernoulli sampling keyed on a row identifier.

Each row is kept independently with probability ``fraction``, decided by a hash
of the seed and the row's key rather than by a random stream: the same seed on
the same rows keeps the same rows, however the data is partitioned or retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform_from_key(keys: list[Column], seed: int) -> Column:
    """A number in [0, 1) determined by ``seed`` and the ``keys`` values."""
    h = F.xxhash64(F.lit(seed), *keys)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def bernoulli_sample(df: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, reproducibly by ``seed``.

    ``keys`` must identify a row (distinct rows must differ in them).
    """
    return df.where(uniform_from_key([F.col(k) for k in keys], seed) < F.lit(fraction))
