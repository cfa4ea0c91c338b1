"""Weighted PageRank over an edge list, as iterated DataFrame joins.

With teleport probability 1 - d and the rank of nodes without out-edges spread
evenly, the ranks solve r = a * 1 + d * M^T r, where M holds the transition
weights w(u, v) / W(u) and a = (1 - d + d * (rank of such nodes)) / N is one
number. Hence r is proportional to y = (I - d M^T)^-1 1, which the iteration
y <- 1 + d M^T y reaches, and r = y / sum(y). Starting at 1 / (1 - d), the mean of
y in a graph where every node has out-edges, leaves only the differences between
nodes to settle. Each step is one join of the current values to the edges and one
aggregation per target. Lineage is cut with a checkpoint to the shared checkpoint
folder every ``check_every`` steps, where the change is also measured.

The edge list is an aggregate (one row per node pair), so its size follows the
number of distinct pairs, not the rows behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 400,
    check_every: int = 5,
) -> DataFrame:
    """Ranks (node, rank) solving r(v) = (1-d)/N + d(sum_u r(u) w(u,v)/W(u) + sum_{W(u)=0} r(u)/N).

    Nodes are every ``src`` and ``dst``; ranks sum to 1. Iterates until the L1
    change of the normalised ranks over ``check_every`` steps is below ``tol``,
    and raises when ``max_iter`` steps don't get there. No edges give no ranks.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("u").agg(F.sum("w").alias("w_out"))
    p = e.join(out_w, "u").select("u", "v", (F.lit(damping) * F.col("w") / F.col("w_out")).alias("p")).checkpoint()
    nodes = p.select(F.col("u").alias("node")).union(p.select("v")).distinct().checkpoint()
    ones = nodes.select("node", F.lit(1.0).alias("c"))
    y = nodes.select("node", F.lit(1.0 / (1.0 - damping)).alias("y"))
    before = _normalised(y)
    for done in range(check_every, max_iter + check_every, check_every):
        for _ in range(check_every):
            moved = p.join(y.withColumnRenamed("node", "u"), "u").select(F.col("v").alias("node"), (F.col("y") * F.col("p")).alias("c"))
            # Every node gets 1 plus its incoming contributions, in one aggregation.
            y = ones.unionByName(moved).groupBy("node").agg(F.sum("c").alias("y"))
        y = y.checkpoint()
        ranks = _normalised(y).checkpoint()
        change = ranks.join(before.withColumnRenamed("rank", "before"), "node").agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0]
        if change is None or change < tol:
            return ranks
        before = ranks
    raise RuntimeError(f"ranks still change by {change} after {done} steps; allow more than max_iter={max_iter}")


def _normalised(values: DataFrame) -> DataFrame:
    total = values.select(F.sum("y")).scalar()
    return values.select("node", (F.col("y") / total).alias("rank"))
