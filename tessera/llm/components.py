"""Connected components of a graph of ids, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


LINKS_PER_PART = 500_000


def components(links: DataFrame) -> DataFrame:
    """node, root for each linked node, where root is the smallest node of its component.

    ``links`` has columns a and b. Every round hangs the neighbours of a node
    on the smallest of them; rounds grow with the logarithm of the longest
    path. Links are checkpointed after each round and never collected.
    """
    checkpoint_root(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    # Links are few beside the texts they join; tables of this many parts avoid many tiny files.
    parts = 1 + links.count() // LINKS_PER_PART
    edges = links.select(larger, smaller).filter("a > b").distinct().coalesce(parts).checkpoint()
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).coalesce(parts)
        # Larger neighbours of each node hang on the smallest of its neighbours and itself.
        large = (both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .distinct().coalesce(parts))
        # Then each node and its smaller neighbours hang on the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("root")).coalesce(parts)
        edges = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(lowest.select("a", F.col("root").alias("b")))
                 .filter("a > b").distinct().coalesce(parts).checkpoint())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one other that itself hangs on none."""
    nodes = edges.select("a").unionByName(edges.select(F.col("b").alias("a")).distinct())
    return nodes.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty()
