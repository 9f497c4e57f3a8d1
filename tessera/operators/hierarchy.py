"""Walking an adjacency list (id, parent) from its roots.

Every row keeps a pointer to an ancestor and the path from there.  Each round
joins the pointers with themselves, which doubles their distance, so a tree of
depth d takes about log2(d) rounds.  Rounds are checkpointed to the shared
folder, so a lost executor recomputes one round at most.  Rows whose chain ends
in a missing parent or in a loop are never reached, exactly as in a recursive CTE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, written


def walk_down(edges: DataFrame, id_col: str, parent_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """All rows reachable from a root (NULL parent), with ``level``,
    ``root_id``, ``path_ids`` (ids from the root down, as an array) and the
    ``carry`` columns of each row.

    A cycle that a root reaches, which takes repeated ids, raises ValueError.
    """
    cols = [id_col, parent_col, *carry]
    state = cut_lineage(edges.select(*cols, F.col(parent_col).alias("_up"), F.array(id_col).alias("path_ids")))
    rows, reached, distance = state.count(), state.where("_up is null").count(), 1
    while True:
        above = state.select(F.col(id_col).alias("_id"), F.col("_up").alias("_next"), F.col("path_ids").alias("_above"))
        moved = state.where("_up is not null").join(above, F.col("_up") == F.col("_id")).select(
            *cols, F.col("_next").alias("_up"), F.concat("_above", "path_ids").alias("path_ids")
        )
        state = cut_lineage(state.where("_up is null").union(moved))
        before, reached, distance = reached, state.where("_up is null").count(), 2 * distance
        # Depths have no gaps: a round that reaches nobody new is the last.
        if reached == before:
            break
        if distance > 2 * rows:
            raise ValueError("the parent links reach a cycle from a root; ids must be unique")
    return state.where("_up is null").select(
        *cols, (F.size("path_ids") - 1).cast("long").alias("level"), F.element_at("path_ids", 1).alias("root_id"), "path_ids"
    )


def subtree_totals(edges: DataFrame, id_col: str, parent_col: str, value_col: str) -> DataFrame:
    """Per row reachable from a root: direct_reports, reports (rows at any depth
    below) and subtree_total, the sum of ``value_col`` (NULL as 0) over the row and
    everything below.  Ids must be unique.

    Before each round a row knows the totals of the levels within some distance below
    it and the ancestor at that distance.  It adds its totals to those of that
    ancestor, which doubles the distance.  So every row sends one small row per
    round, combined map-side, and no row is ever paired with all of its ancestors.
    """
    own = F.coalesce(F.col(value_col), F.lit(0.0))
    state = edges.select(
        id_col, F.col(parent_col).alias("_up"), F.lit(None).cast("long").alias("direct_reports"),
        F.lit(0).cast("long").alias("reports"), own.alias("subtree_total"),
    )
    reached = -1
    while True:
        moving = state.where("_up is not null")
        above = state.select(F.col(id_col).alias("_id"), F.col("_up").alias("_next"))
        moved = moving.join(above, F.col("_up") == F.col("_id")).drop("_id", "_up").withColumnRenamed("_next", "_up")
        below = moving.groupBy(F.col("_up").alias(id_col)).agg(
            F.sum(F.col("reports") + 1).alias("_more"), F.sum("subtree_total").alias("_plus")
        )
        more = F.coalesce("_more", F.lit(0))
        state = written(
            state.where("_up is null").unionByName(moved).join(below, id_col, "left").select(
                id_col, "_up", F.coalesce("direct_reports", more).alias("direct_reports"),
                (F.col("reports") + more).alias("reports"),
                (F.col("subtree_total") + F.coalesce("_plus", F.lit(0.0))).alias("subtree_total"),
            )
        )
        before, reached = reached, state.where("_up is null").count()
        # Depths have no gaps: a round that reaches nobody new is the last.
        if reached == before:
            return state.where("_up is null").drop("_up")
