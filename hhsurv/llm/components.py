"""Connected components of a graph held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhsurv.session import checkpoint_root


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none itself."""
    ends = edges.select(F.col("node").alias("end"), F.lit(1).alias("up")).union(edges.select("to", F.lit(0)))
    seen = ends.groupBy("end").agg(F.sum("up").alias("up"), F.count("*").alias("edges"))
    return seen.where("up > 1 or (up = 1 and edges > 1)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    links has the columns a and b (long). Each round lets every node point to the
    smallest node among its neighbours and itself, and hands its larger neighbours
    on to that node, so that stars replace chains and paths halve. Hubs stay
    cheap: minima are combined before they are shuffled. Every round is
    checkpointed, and only a count reaches the driver. The rounds end when all
    components are stars.

    Returns node and component, for nodes that have a link to another node.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint()
    while not _all_stars(edges):
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        # larger neighbours go to the smallest one
        large = edges.join(least.withColumnRenamed("node", "to"), "to").select("node", F.col("least").alias("to")).checkpoint()
        # smaller neighbours, and the node itself, meet at the smallest of them
        lower = large.groupBy("node").agg(F.min("to").alias("least"))
        moved = F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to"))
        edges = large.join(lower, "node").select(moved.alias("node"), F.col("least").alias("to")).distinct().checkpoint()
    return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())
