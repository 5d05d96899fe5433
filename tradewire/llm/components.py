"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.llm.storage import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's least node.

    Alternates two steps that only ever move edges towards smaller nodes: each node
    first links its greater neighbours to its least one, then its smaller
    neighbours and itself. The edges end as stars around the roots. A node's least
    neighbour is found by partial aggregation, so hubs of any degree are fine.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = stored(moved.union(least).distinct())
        if small.exceptAll(links).isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                small.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        discard(links)
        links = small
