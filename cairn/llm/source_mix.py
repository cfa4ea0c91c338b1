"""Mixes document sources to target sizes by Pareto order sampling.

Every document is first given the whole copies that its source's rate promises. The
rest of a source's target is drawn in Pareto order: documents are ranked by the odds of
a random number over the odds of their inclusion probability, and taken from the lowest
rank on until the target is filled. Only DataFrame functions are used. The point where a
source's target is filled is found by sums over ever finer ranges of ranks, so no task
ever sorts a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sources.tables import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 10
LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target size of each source: source, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share``
    times the total size by them. A target stops at ``most`` times its source's size; what
    is over goes to the others by weight. One row per source; ``share`` is at most ``most``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    all_weights = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(all_weights, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    # Sources fill up in the order of cap over weight. The level is what one unit of weight
    # gets if all sources before are full; the first source that stays below its cap has the
    # right one, and those after it a lower one.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def pareto_rank(inclusion: Column, seed: int) -> Column:
    """Whole number of RANGE_BITS * LEVELS bits that orders rows as random odds over inclusion odds do."""
    steps = 1 << 52
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(steps)) + 0.5) / steps
    ratio = draw / (1 - draw) * (1 - inclusion) / inclusion
    top = (1 << RANGE_BITS * LEVELS) - 1
    return F.least(F.floor(ratio / (1 + ratio) * (top + 1)), F.lit(top)).cast("long")


def pareto_sample(rows: DataFrame) -> DataFrame:
    """Adds ``taken``, the words taken of each row, so that each source's sum comes near its target.

    ``rows``: doc_id, source, size, copies (expected copies, 0 or more) and need (words that the
    source still lacks beyond whole copies). The row at the edge is taken if that brings the
    sum nearer. Rows with one id share a rank and are taken in the order of their sizes.
    """
    whole = F.floor("copies")
    part = F.col("copies") - whole
    ranked = rows.withColumn("whole", whole).withColumn("rank", F.when((part > 0) & (F.col("size") > 0), pareto_rank(part, seed=8)))
    edge = ranked.groupBy("source").agg(F.first("need").alias("left")).withColumn("edge", F.lit(0).cast("long"))
    for level in range(LEVELS):
        step = 1 << RANGE_BITS * (LEVELS - 1 - level)
        inside = ranked.join(edge.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        inside = inside.where(F.floor(F.col("rank") / (step << RANGE_BITS)) == F.floor(F.col("edge") / (step << RANGE_BITS)))
        so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = (
            inside.groupBy("source", "left", F.floor(F.col("rank") / step).alias("range"))
            .agg(F.sum("size").alias("words"))
            .withColumn("left", F.col("left") - F.coalesce(F.sum("words").over(so_far), F.lit(0)))
            .where("left > 0")
        )
        last = ranges.groupBy("source").agg(F.max_by("left", "range").alias("left"), F.max("range").alias("range"))
        edge = last.select("source", "left", (F.col("range") * step).alias("edge"))
    near = edge.select(F.col("source").alias("s"), "left", "edge")
    placed = ranked.join(near, F.col("source").eqNullSafe(F.col("s")), "left")
    at_edge = F.col("rank") == F.col("edge")
    # Only rows of one rank out of 2^30 meet in a window; all others are groups of their own.
    tied = Window.partitionBy("source", F.when(at_edge, F.lit(-1)).otherwise(F.xxhash64("doc_id"))).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("left") - F.coalesce(F.sum("size").over(tied), F.lit(0))
    drawn = F.when(F.col("rank") < F.col("edge"), 1).when(at_edge & (room * 2 >= F.col("size")), 1).otherwise(0)
    return placed.withColumn("taken", ((F.col("whole") + drawn) * F.col("size")).cast("long")).drop("s", "left", "edge", "rank", "whole")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words of each document a mix of weighted sources takes.

    Reads doc_id, text and source of ``docs``; other columns are ignored. Returns doc_id, size
    (words; 0 for null text), source_size, target (of its source) and taken (whole copies only,
    repeats counted), a row for each input row. Null is a source of its own. A row with no words
    takes nothing. The draw depends on doc_id alone, so a rerun gives the same mix. No rows give no rows.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = materialize(sizes, docs.sparkSession, "sizes")
    targets = materialize(source_targets(sizes, weights, share, most).withColumnRenamed("source", "s"), docs.sparkSession, "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rows = rows.withColumn("copies", rate).withColumn("need", F.col("target") - F.floor("copies") * F.col("source_size"))
    return pareto_sample(rows).select("doc_id", "size", "source_size", "target", "taken")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2, 1 in turn and share 150% of all words."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
