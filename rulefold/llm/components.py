"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.session import reliable_checkpoint


def _minimum(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node of the links (a, b).

    Each round hangs all larger neighbours of a node under the least one, then all smaller
    ones. The number of rounds grows with the logarithm of the longest path, and no step
    gathers a node's neighbours in one place. Links may repeat and point either way; those
    from a node to itself count for nothing. Nodes without links are not returned.
    """
    edges = reliable_checkpoint(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_minimum(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_minimum(large), "a")
        small = small.select(F.col("a"), F.col("least").alias("b")).union(small.where("b != least").select("b", "least"))
        edges = reliable_checkpoint(small.distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
