"""Approximate and pseudo-random jobs checked by their stated bounds."""

import math

import oracle
from tessera.plans import shop


def test_order_value_quantiles_rank_bounds(spark, mid_dir):
    con = oracle.duck(mid_dir)
    got = {r["month"]: r for r in shop.approx_order_value_quantiles(spark, mid_dir).collect()}
    totals = {}
    for month, total in con.sql(
        "SELECT strftime(order_date, '%Y-%m'), total_cents FROM shop_order WHERE total_cents IS NOT NULL"
    ).fetchall():
        totals.setdefault(month, []).append(total)
    assert set(got) == set(totals)
    for month, values in totals.items():
        values.sort()
        n = len(values)
        assert got[month]["orders"] == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[month][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(p * n)
            assert ranks, (month, col)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (month, col)


def test_sample_buckets_repeatable_and_uniform(spark, mid_dir):
    a = shop.shopper_sample_bucket(spark, mid_dir, n=10, seed=3)
    b = shop.shopper_sample_bucket(spark, mid_dir, n=10, seed=3)
    assert a.exceptAll(b).count() == 0
    rows = a.count()
    counts = [r["count"] for r in a.groupBy("bucket").count().collect()]
    assert len(counts) == 10 and sum(counts) == rows
    sd = math.sqrt(rows * 0.1 * 0.9)
    assert all(abs(c - rows / 10) <= 5 * sd for c in counts)
    sample = shop.sample_bucket(a).collect()
    assert all(r["bucket"] == 0 for r in sample)
