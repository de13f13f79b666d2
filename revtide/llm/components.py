"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revtide.session import scratch_path


def _linked(edges: DataFrame, both: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them.

    With ``both``, larger neighbours of a node are linked to the least node
    around it; without, a node and its smaller neighbours are.
    """
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = around.join(least, "a")
    if both:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    near = near.select("b", "least").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) with a smaller one in its component.

    ``root`` is the least node that can be reached.  Every round is one job
    whose links go to the shared scratch folder; rounds grow with the
    logarithm of the longest path.  Links of a node to itself are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        path, seen = scratch_path(spark, "links"), Observation("links")
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        edges.observe(seen, F.count(F.lit(1)).alias("n"), digest.alias("digest")).write.parquet(path)
        edges, now = spark.read.parquet(path), tuple(seen.get.values())
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        edges = _linked(_linked(edges, True), False)
