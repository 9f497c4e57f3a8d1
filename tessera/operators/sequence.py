"""Ordered (window-like) computations that stay distributed.

Spark evaluates a window with no PARTITION BY, or one whose partition key is
hot, in a single task.  ``ordered_scan`` computes the same results with a
segmented scan instead:

1. rows are range-partitioned on (group keys, order keys) and sorted inside
   each partition, so a hot group is spread over many partitions;
2. the result is checkpointed to the shared folder, which pins the sampled
   range boundaries and each row's (partition, position);
3. a window partitioned by (partition, group) computes local positions, tie
   runs and running sums;
4. a per-partition summary (one row per partition: its size is bounded by the
   partition count, not by the data) says what the first group of every
   partition carries over from earlier partitions.  It is broadcast back.

The order must be total: callers end ``order`` with a unique tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tessera.runtime import cut_lineage

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1

PART, POS = "_sq_part", "_sq_pos"
_MID = "_sq_mid"


def range_ordered(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order`` and pin the result.

    Adds ``_sq_part`` (partition index) and ``_sq_pos`` (0-based position in
    the partition); together they give the global order.  Without an explicit
    partition count, adaptive execution sizes the range partitions from the
    data (small inputs get few partitions, a hot key still spans many).
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).withColumn(_MID, F.monotonically_increasing_id())
    ranged = cut_lineage(ranged)
    return (
        ranged.withColumn(PART, F.shiftrightunsigned(F.col(_MID), _POS_BITS))
        .withColumn(POS, F.col(_MID).bitwiseAND(F.lit(_POS_MASK)))
        .drop(_MID)
    )


def global_position() -> Column:
    """The position of a row placed by ``range_ordered`` among all rows."""
    return F.shiftleft(F.col(PART), _POS_BITS) + F.col(POS)


def earlier_max(placed: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Add, under each name of ``values``, the largest such value among all
    earlier rows with the same ``key``, NULL where there is none.

    ``placed`` comes from ``range_ordered`` by ``key`` and an order within it.  A
    key may span many partitions: each takes over the largest values of those
    before it, from one row per key and partition.  The values are pinned, since
    they are read twice.  ``key`` is never NULL.
    """
    rows = cut_lineage(placed.withColumns(values))
    within = Window.partitionBy(key, PART).orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(key, PART)
        .agg(*[F.max(name).alias(name) for name in values])
        .select(key, PART, *[F.max(name).over(across).alias(f"_sq_in_{name}") for name in values])
    )
    return (
        rows.join(carried, [key, PART])
        .withColumns({name: F.greatest(F.max(name).over(within), F.col(f"_sq_in_{name}")) for name in values})
        .drop(*[f"_sq_in_{name}" for name in values])
    )


def scan_keys(order: Sequence[Column], group_by: Sequence[str] = ()) -> list[Column]:
    """The placement order ``ordered_scan`` uses: group keys, then ``order``."""
    return [F.col(g).asc_nulls_first() for g in group_by] + list(order)


def _carry_over(rows, sum_cols):
    """Walk the per-partition summaries in order (driver side, one row per
    partition) and compute what each partition's first group inherits."""
    out = []
    state = None
    totals: dict = {}
    for r in rows:
        first, last = r["first"], r["last"]
        if first["g"] == last["g"]:
            totals[first["g"]] = totals.get(first["g"], 0) + r["n"]
        else:
            totals[first["g"]] = totals.get(first["g"], 0) + r["n_first"]
            totals[last["g"]] = totals.get(last["g"], 0) + last["n_last_g"]
    for r in rows:
        first, last = r["first"], r["last"]
        carry = state if (state is not None and state["g"] == first["g"]) else None
        cont = carry is not None and carry["last_v"] == first["v"]
        out.append(
            (
                r[PART],
                first["g"],
                first["v"],
                last["g"],
                carry["rows"] if carry else 0,
                carry["dense"] if carry else 0,
                carry["tie_start"] if cont else None,
                1 if cont else 0,
                totals[first["g"]],
                totals[last["g"]],
                *[carry["sums"][c] if carry else 0 for c in sum_cols],
            )
        )
        if first["g"] == last["g"] and carry is not None:
            rows_so_far = carry["rows"] + last["n_last_g"]
            sums = {c: carry["sums"][c] + (last[f"sum_{c}"] or 0) for c in sum_cols}
            dense = carry["dense"] + last["dense_last_g"] - (1 if cont else 0)
            if first["v"] == last["v"] and cont:
                tie_start = carry["tie_start"]
            else:
                tie_start = rows_so_far - last["n_last_tie"] + 1
        else:
            rows_so_far = last["n_last_g"]
            sums = {c: last[f"sum_{c}"] or 0 for c in sum_cols}
            dense = last["dense_last_g"]
            tie_start = rows_so_far - last["n_last_tie"] + 1
        state = {
            "g": last["g"], "rows": rows_so_far, "sums": sums, "dense": dense,
            "last_v": last["v"], "tie_start": tie_start,
        }
    return out


def ordered_scan(
    df: DataFrame,
    order: Sequence[Column],
    group_by: Sequence[str] = (),
    tie_by: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    partitions: int | None = None,
    presorted: bool = False,
) -> DataFrame:
    """Positions, ranks, group sizes and running sums within ordered groups.

    ``order`` is the sort order inside a group and must end in a unique
    tie-break; ``tie_by`` names the leading order columns whose equal values
    share a rank.  NULL group keys form a group.  Adds:

    * ``row_in_group``: 1-based position (ROW_NUMBER);
    * ``group_rows``: rows in the group (COUNT(*) over the group);
    * ``rank_in_group`` and ``dense_in_group`` when ``tie_by`` is given;
    * ``cum_<c>``: running sum of each ``sum_cols`` column, NULL counted as 0.

    With ``presorted`` the input already carries the placement columns of
    ``range_ordered(df, group keys + order)``; iterative jobs place their rows
    once and rescan them with changing values.
    """
    spark = df.sparkSession
    if presorted:
        base = df
    else:
        base = range_ordered(df, scan_keys(order, group_by), partitions)

    gcols = [F.col(g) for g in group_by]
    gkey = F.struct(*gcols) if group_by else F.struct(F.lit(0).alias("all"))
    tkey = F.struct(*[F.col(t) for t in tie_by]) if tie_by else F.struct(F.lit(0).alias("none"))
    wl = Window.partitionBy(F.col(PART), *gcols).orderBy(F.col(POS))
    run = wl.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = (
        base.withColumn("_sq_g", gkey)
        .withColumn("_sq_v", tkey)
        .withColumn("_sq_row", F.row_number().over(wl))
        .withColumn("_sq_n", F.count(F.lit(1)).over(Window.partitionBy(F.col(PART), *gcols)))
    )
    prev = F.lag(F.col("_sq_v")).over(wl)
    local = local.withColumn(
        "_sq_change", F.when(prev.isNull() | ~prev.eqNullSafe(F.col("_sq_v")), 1).otherwise(0)
    ).withColumn("_sq_dense", F.sum("_sq_change").over(run)).withColumn(
        "_sq_tie_start",
        F.col("_sq_row")
        - F.row_number().over(Window.partitionBy(F.col(PART), *gcols, F.col("_sq_v")).orderBy(F.col(POS)))
        + 1,
    )
    for c in sum_cols:
        local = local.withColumn(f"_sq_cum_{c}", F.sum(F.coalesce(F.col(c), F.lit(0))).over(run))

    # Per-partition summary from plain aggregates over the placed rows (runs
    # of equal (group, tie value) are contiguous inside a partition), so the
    # windows below are evaluated once, for the output only.
    placed = base.withColumn("_sq_g", gkey).withColumn("_sq_v", tkey)
    runs = placed.groupBy(PART, "_sq_g", "_sq_v").agg(
        F.count(F.lit(1)).alias("tn"),
        F.min(POS).alias("tmin"),
        F.max(POS).alias("tmax"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"ts_{c}") for c in sum_cols],
    )
    groups = runs.groupBy(PART, "_sq_g").agg(
        F.sum("tn").alias("gn"),
        F.count(F.lit(1)).alias("gdense"),
        F.min("tmin").alias("gmin"),
        F.max("tmax").alias("gmax"),
        F.min_by("_sq_v", "tmin").alias("gfirst_v"),
        F.max_by(F.struct(F.col("_sq_v").alias("v"), F.col("tn").alias("n")), "tmax").alias("glast"),
        *[F.sum(f"ts_{c}").alias(f"gs_{c}") for c in sum_cols],
    )
    summary = groups.groupBy(PART).agg(
        F.sum("gn").alias("n"),
        F.min_by(F.struct(F.col("_sq_g").alias("g"), F.col("gfirst_v").alias("v"), F.col("gn").alias("n")), "gmin").alias("first"),
        F.max_by(
            F.struct(
                F.col("_sq_g").alias("g"),
                F.col("glast.v").alias("v"),
                F.col("gn").alias("n_last_g"),
                F.col("glast.n").alias("n_last_tie"),
                F.col("gdense").alias("dense_last_g"),
                *[F.col(f"gs_{c}").alias(f"sum_{c}") for c in sum_cols],
            ),
            "gmax",
        ).alias("last"),
    ).withColumn("n_first", F.col("first.n"))
    rows = sorted(summary.collect(), key=lambda r: r[PART])
    carry = _carry_over(rows, sum_cols)

    g_type = local.schema["_sq_g"].dataType
    v_type = local.schema["_sq_v"].dataType
    sum_types = [
        LongType() if isinstance(summary.schema["last"].dataType[f"sum_{c}"].dataType, LongType) else DoubleType()
        for c in sum_cols
    ]
    schema = StructType(
        [
            StructField(PART, LongType()),
            StructField("_c_first_g", g_type),
            StructField("_c_first_v", v_type),
            StructField("_c_last_g", g_type),
            StructField("_c_rows", LongType()),
            StructField("_c_dense", LongType()),
            StructField("_c_tie_start", LongType()),
            StructField("_c_tie_cont", LongType()),
            StructField("_c_first_total", LongType()),
            StructField("_c_last_total", LongType()),
            *[StructField(f"_c_sum_{c}", t) for c, t in zip(sum_cols, sum_types)],
        ]
    )
    carry_df = spark.createDataFrame(carry, schema)

    keep = (PART, POS) if presorted else ()
    j = local.join(F.broadcast(carry_df), PART)
    in_first = F.col("_sq_g").eqNullSafe(F.col("_c_first_g"))
    in_first_tie = in_first & F.col("_sq_v").eqNullSafe(F.col("_c_first_v"))
    c_rows = F.when(in_first, F.col("_c_rows")).otherwise(F.lit(0))
    out = j.withColumn("row_in_group", c_rows + F.col("_sq_row")).withColumn(
        "group_rows",
        F.when(in_first, F.col("_c_first_total"))
        .when(F.col("_sq_g").eqNullSafe(F.col("_c_last_g")), F.col("_c_last_total"))
        .otherwise(F.col("_sq_n")),
    )
    if tie_by:
        cont = in_first & (F.col("_c_tie_cont") == 1)
        out = out.withColumn(
            "rank_in_group",
            F.when(cont & in_first_tie, F.col("_c_tie_start")).otherwise(c_rows + F.col("_sq_tie_start")),
        ).withColumn(
            "dense_in_group",
            F.when(in_first, F.col("_c_dense") - F.col("_c_tie_cont")).otherwise(F.lit(0)) + F.col("_sq_dense"),
        )
    for c in sum_cols:
        out = out.withColumn(
            f"cum_{c}",
            F.when(in_first, F.col(f"_c_sum_{c}")).otherwise(F.lit(0)) + F.col(f"_sq_cum_{c}"),
        )
    return out.drop(*[c for c in out.columns if (c.startswith("_sq_") or c.startswith("_c_")) and c not in keep])


def ntile(row_col: Column, rows_col: Column, tiles: int) -> Column:
    """NTILE from a 1-based position and the group size: the first
    ``rows % tiles`` tiles hold one extra row."""
    q = F.floor(rows_col / tiles)
    rem = rows_col % tiles
    big = rem * (q + 1)
    return (
        F.when(row_col <= big, F.floor((row_col - 1) / (q + 1)) + 1)
        .otherwise(rem + F.floor((row_col - big - 1) / q) + 1)
        .cast("long")
    )


def percent_rank(rank_col: Column, rows_col: Column) -> Column:
    """(rank - 1) / (rows - 1), and 0 for a single row."""
    return F.when(rows_col <= 1, F.lit(0.0)).otherwise((rank_col - 1) / (rows_col - 1)).cast("double")


def shift_join(indexed: DataFrame, index_col: str, offset: int, cols: Sequence[str], prefix: str) -> DataFrame:
    """Attach the values of ``cols`` from the row ``offset`` positions earlier
    (``offset`` > 0, a LAG) or later (< 0, a LEAD) in a global 1-based index.

    An equi-join on a unique index: no skew, no single-partition window.
    """
    other = indexed.select(
        (F.col(index_col) + F.lit(offset)).alias(index_col),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    return indexed.join(other, index_col, "left")
