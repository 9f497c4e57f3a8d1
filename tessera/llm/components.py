"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest one among them.

    ``larger_only`` moves the larger neighbours, otherwise the node and its
    smaller ones.  The smallest neighbour is an aggregate that joins back, so a
    node with very many links is never gathered in one place.
    """
    if larger_only:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = near.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    Links have no direction; links to itself or to null say nothing.  The two
    star operations alternate until nothing moves, which takes a number of
    rounds that grows with the logarithm of the graph, each checkpointed.
    """
    x, y = F.col(a), F.col(b)
    links = cut_lineage(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct())
    state = None
    while True:
        links = cut_lineage(_towards_minimum(_towards_minimum(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
