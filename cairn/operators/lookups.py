"""Dimension lookups: role joins and one canonical dimension row per key.

Fact tables here are joined to a small dimension (the zone lookup). Where the
per-row detail is not needed, the fact side is aggregated to one row per key
first, so the join touches a few thousand rows whatever the size of the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The size is checked by counting at most ``max_rows + 1`` rows. Beyond the
    bound the frame is returned unmarked and Spark plans a shuffle join, which
    adaptive execution can still convert or split for skew at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def canonical_rows(dim: DataFrame, key: str, order_col: str, attrs: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the smallest ``order_col``.

    Strings compare by UTF-8 bytes; a NULL ``order_col`` is chosen only when the
    key has no other row. Ties on ``order_col`` take the smallest remaining
    attributes, so the choice is deterministic.
    """
    others = [a for a in attrs if a != order_col]
    best = F.min(F.struct(F.col(order_col).isNull().alias("_null"), F.col(order_col), *[F.col(a) for a in others]))
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("_best"))
        .select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs])
    )


def join_role(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    attrs: dict[str, str],
) -> DataFrame:
    """Left-join ``dim`` to ``facts`` in one role, renaming its attributes.

    ``attrs`` maps dimension column to output name. A fact whose key matches k
    dimension rows appears k times; an unmatched fact keeps NULL attributes.
    """
    side = dim.select(F.col(dim_key).alias("_dim_key"), *[F.col(c).alias(o) for c, o in attrs.items()])
    return facts.join(side, F.col(fact_key) == F.col("_dim_key"), "left").drop("_dim_key")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (group keys may be NULL)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
