"""Physical plan checks: filters reach the scan, columns are pruned, no
Python runs in relational jobs, stored buckets join without a shuffle."""

from tessera.plans import registry, shop, shop_time


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_filter_is_pushed_to_parquet(spark, small_dir):
    plan = _plan(shop.orders_in_window(spark, small_dir))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(order_date" in plan and "In(status" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(shop.orders_by_month(spark, small_dir))
    assert "ReadSchema: struct<order_date:timestamp_ntz,total_cents:bigint>" in plan


def test_relational_jobs_run_no_python(spark, small_dir):
    for df in (
        shop.customer_spend_report(spark, small_dir),
        shop.product_spec_edit(spark, small_dir),
        registry.course_popularity_report(spark, small_dir),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_bucketed_tables_join_without_exchange(spark, small_dir, scratch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = shop_time.bucketed_order_join(spark, small_dir, buckets=4, out_dir=scratch)
        df.count()
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_global_orderings_never_use_one_partition(spark, small_dir):
    from tessera.plans import ranks

    for df in (shop_time.order_running_total(spark, small_dir), ranks.gpa_global_rank(spark, small_dir)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
