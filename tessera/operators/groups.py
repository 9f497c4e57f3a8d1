"""Groups of items that are linked, directly or in turn, by what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import written


def linked_groups(links: DataFrame, item: str, shared: str) -> DataFrame:
    """(``item``, group): the smallest item that can be reached through values of
    ``shared``.  ``links`` must not hold NULLs.

    Every item points to a smaller one of its group or to itself.  In each round it
    passes the smallest pointer among those it shares a value with to itself and to
    the item that it points to, and then skips one pointer.  So whole parts join at
    once, and n links take about log2(n) rounds.  Pointers are combined map-side: a
    value shared by very many items is one row after the first step.
    """
    links = written(links.select(item, shared).distinct())
    labels = links.select(item).distinct().withColumn("group", F.col(item))
    while True:
        known = links.join(labels, item)
        smallest = known.groupBy(shared).agg(F.min("group").alias("_least"))
        offers = known.join(smallest, shared).select(F.explode(F.array(item, "group")).alias(item), "_least")
        near = offers.groupBy(item).agg(F.min("_least").alias("_near"))
        skip = near.select(F.col(item).alias("_near"), F.col("_near").alias("_next"))
        moved = written(
            near.join(skip, "_near").join(labels, item)
            .select(item, F.col("_next").alias("group"), (F.col("_next") != F.col("group")).alias("_moved"))
        )
        labels = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return labels
