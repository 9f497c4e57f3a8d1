"""The segmented ordered scan equals Spark's own windows for any partition
count, with ties, NULL values, NULL groups and groups spanning partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.sequence import ntile, ordered_scan, percent_rank, shift_join


def _rows(seed, n):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # Made-up rows: a hot group, NULL groups, heavy value ties and NULL values.
        g = 1 if rnd.random() < 0.4 else (None if rnd.random() < 0.1 else rnd.randint(2, 6))
        v = None if rnd.random() < 0.1 else rnd.choice([1.0, 2.0, 2.5, 3.0, float(rnd.randint(0, 40))])
        x = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        out.append((i, g, v, x))
    return out


@pytest.mark.parametrize("seed,n,parts", [(1, 300, 1), (2, 300, 7), (3, 500, 37), (4, 50, 64), (5, 1, 3)])
@pytest.mark.parametrize("grouped", [False, True])
def test_scan_matches_windows(spark, seed, n, parts, grouped):
    df = spark.createDataFrame(_rows(seed, n), "id long, g long, v double, x long")
    groups = ["g"] if grouped else []
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = ordered_scan(df, order, group_by=groups, tie_by=["v"], sum_cols=["x"], partitions=parts)
    part = Window.partitionBy(*groups)
    w = part.orderBy(*order)
    wt = part.orderBy(F.col("v").desc_nulls_last())
    ref = df.select(
        "id",
        F.row_number().over(w).alias("rn"),
        F.rank().over(wt).alias("rk"),
        F.dense_rank().over(wt).alias("dr"),
        F.count(F.lit(1)).over(part).alias("n"),
        F.sum(F.coalesce("x", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cs"),
        F.ntile(4).over(w).alias("nt"),
        F.percent_rank().over(wt).alias("pr"),
    )
    cmp = got.join(ref, "id")
    assert cmp.count() == n
    bad = cmp.where(
        "rn != row_in_group OR rk != rank_in_group OR dr != dense_in_group OR n != group_rows OR cs != cum_x"
    )
    assert bad.count() == 0
    tiles = cmp.where(ntile(F.col("row_in_group"), F.col("group_rows"), 4) != F.col("nt"))
    assert tiles.count() == 0
    pr = cmp.where(F.abs(percent_rank(F.col("rank_in_group"), F.col("group_rows")) - F.col("pr")) > 1e-12)
    assert pr.count() == 0


def test_shift_join_is_lag_and_lead(spark):
    df = spark.createDataFrame([(i, i * 10) for i in range(1, 8)], "pos long, v long")
    lag = {r["pos"]: r["prev_v"] for r in shift_join(df, "pos", 2, ["v"], "prev_").collect()}
    lead = {r["pos"]: r["next_v"] for r in shift_join(df, "pos", -1, ["v"], "next_").collect()}
    assert lag == {1: None, 2: None, 3: 10, 4: 20, 5: 30, 6: 40, 7: 50}
    assert lead == {1: 20, 2: 30, 3: 40, 4: 50, 5: 60, 6: 70, 7: None}
