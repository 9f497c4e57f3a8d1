"""Stored tables: versions replace each other for readers, and partitioned
writes split a hot partition value over several files."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import shop_time
from tessera.sources.store import current_paths, merge_small_files, read_current, spread_for_partitioned_write, write_together, write_version


def test_rerun_replaces_for_readers(spark, scratch):
    table = f"{scratch}/t"
    write_version(spark.range(5), table)
    write_version(spark.range(3), table)
    assert sorted(r["id"] for r in read_current(spark, table).collect()) == [0, 1, 2]


def test_hot_partition_value_is_split(spark, scratch):
    # Made-up rows: one day holds most of them.
    df = spark.range(0, 5000).select(
        F.col("id"), F.when(F.col("id") < 4000, F.lit("2024-01-01")).otherwise(F.lit("2024-01-02")).alias("day")
    )
    out = f"{scratch}/p"
    spread_for_partitioned_write(df, "day", rows_per_file=1000).write.partitionBy("day").parquet(out)
    hot = glob.glob(os.path.join(out, "day=2024-01-01", "*.parquet"))
    cold = glob.glob(os.path.join(out, "day=2024-01-02", "*.parquet"))
    assert len(hot) > 1 and len(cold) == 1
    back = spark.read.parquet(out)
    assert back.count() == 5000 and back.select("id").distinct().count() == 5000


def test_a_run_that_stops_between_two_tables_changes_neither(spark, scratch):
    write_together({"a": spark.range(3), "b": spark.range(4)}, scratch)
    broken = spark.range(5).select(F.raise_error(F.lit("lost")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        write_together({"a": spark.range(9), "b": broken}, scratch)
    assert [read_current(spark, scratch, name=n).count() for n in "ab"] == [3, 4]
    write_together({"a": spark.range(1), "b": spark.range(2)}, scratch)
    assert [read_current(spark, scratch, name=n).count() for n in "ab"] == [1, 2]


def _sizes(spark, table):
    return {
        f: os.path.getsize(f) for p in current_paths(spark, table)
        for f in (glob.glob(f"{p.removeprefix('file:')}/*.parquet") or [p.removeprefix("file:")])
    }


def test_only_small_files_are_merged_and_only_once(spark, scratch):
    rows = spark.range(0, 60_000, 1, 2).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    small = spark.range(60_000, 66_000, 1, 40).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    write_version(rows.union(small), scratch)
    before = _sizes(spark, scratch)
    assert merge_small_files(spark, scratch, target_bytes=200_000) == 40
    after = _sizes(spark, scratch)
    large = {f for f, n in before.items() if n > 1_000_000}
    assert len(large) == 2 and {os.path.realpath(f) for f in large} < {os.path.realpath(f) for f in after}
    assert 4 <= len(after) <= 6
    assert merge_small_files(spark, scratch, target_bytes=200_000) == 0 and _sizes(spark, scratch) == after
    assert read_current(spark, scratch).selectExpr("count(*)", "count(distinct id)", "max(id)").first()[:] == (66_000, 66_000, 65_999)


def _rows_scanned(df):
    """Rows of the row groups that a scan could not skip."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = (plan.finalPhysicalPlan() if "Adaptive" in plan.nodeName() else plan).collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_order_lookup_skips_row_groups(spark, mid_dir, scratch):
    extract = shop_time.recent_orders_extract(spark, mid_dir, out_dir=scratch, files=20, since="2024-01-01")
    rows, some = extract.count(), extract.orderBy("order_id").limit(200).collect()[-1]["order_id"]
    found = extract.where(F.col("order_id") == some)
    assert found.count() == 1 and _rows_scanned(found) < 0.2 * rows
