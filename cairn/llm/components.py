"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cairn.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b), the smallest node it is connected to: node, component.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest node around it, then its smaller ones too. Both keep what is connected and flatten
    it into stars. Each round is written to the shared checkpoint folder. Self-links are ignored.
    """
    spark = links.sparkSession
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), spark, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(down, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Counted while they are written, which saves a job in each round.
        seen = Observation()
        flat = smaller.unionByName(down.withColumnRenamed("low", "b")).distinct()
        edges = materialize(flat.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")), spark, "links")
        state = seen.get
        if state == before:
            roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = state
