"""Connected components of a table of links, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import Stager


def connected_components(links: DataFrame, stage: Stager) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Each round links the larger neighbours of every node to its least neighbour, then all its smaller
    ones, until every node hangs directly on the least of its component. Hubs are pre-aggregated for the
    least neighbour; their links are spread by the join. Every round is a written table.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stage(large.distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = stage(small.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        if edges.exceptAll(following).isEmpty() and following.count() == edges.count():
            break
        edges = following
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
