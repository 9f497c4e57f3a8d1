"""Streaming jobs: files arrive over time, the job stops and restarts from its
checkpoint, and the final result equals the batch statement of it."""

import pytest
from pyspark.sql import functions as F

import oracle
from tessera.sources.tables import read_table
from tessera.streaming import carts
from tessera.streaming import events as S
from tessera.streaming import orders


def test_ingest_stream_restart(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    ev = read_table(spark, small_dir, "app_event")
    ev.where(F.col("event_id") % 2 == 0).write.parquet(f"{landing}/part_a")
    S.run_ingest_stream(spark, landing, out, files_per_batch=1, pattern="*.parquet")
    first = S.read_ingested(spark, out).count()
    ev.where(F.col("event_id") % 2 == 1).unionByName(ev.where(F.col("event_id") % 10 == 0)).write.parquet(
        f"{landing}/part_b"
    )
    S.run_ingest_stream(spark, landing, out, files_per_batch=1, pattern="*.parquet")
    S.run_ingest_stream(spark, landing, out, files_per_batch=1, pattern="*.parquet")
    got = S.read_ingested(spark, out)
    assert 0 < first < got.count()
    con = oracle.duck(small_dir)
    oracle.assert_same(got, con, S.STREAM_INGEST_APP_EVENTS_SQL)


def test_hourly_counts_stream_restart(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    ev = read_table(spark, small_dir, "app_event")
    ev.where(F.col("event_id") % 3 != 0).write.parquet(f"{landing}/part_a")
    S.run_count_stream(spark, landing, out, files_per_batch=1, pattern="*.parquet")
    # Late arrivals, including copies of events already counted.
    ev.where(F.col("event_id") % 3 == 0).unionByName(ev.where(F.col("event_id") % 7 == 0)).write.parquet(
        f"{landing}/part_b"
    )
    S.run_count_stream(spark, landing, out, files_per_batch=1, pattern="*.parquet")
    con = oracle.duck(small_dir)
    oracle.assert_same(S.read_hourly(spark, out), con, S.STREAM_EVENT_TYPE_COUNTS_SQL)


def test_abandoned_carts_stream_restart(spark, small_dir, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    ev = read_table(spark, small_dir, "app_event")
    purchases = F.lower(F.trim("event_type")) == "purchase"
    ev.where(~purchases).write.parquet(f"{landing}/part_a")
    carts.run_cart_stream(spark, landing, out, pattern="*.parquet")
    first = carts.read_abandoned(spark, out).count()
    # Late purchases withdraw carts; copies change nothing.
    ev.where(purchases).unionByName(ev.where(F.col("event_id") % 7 == 0)).write.parquet(f"{landing}/part_b")
    carts.run_cart_stream(spark, landing, out, pattern="*.parquet")
    carts.run_cart_stream(spark, landing, out, pattern="*.parquet")
    got = carts.read_abandoned(spark, out)
    assert 0 < got.count() != first
    oracle.assert_same(got, oracle.duck(small_dir), carts.STREAM_ABANDONED_CARTS_SQL)


@pytest.mark.parametrize("query, sql", [
    (carts.stream_abandoned_carts, carts.STREAM_ABANDONED_CARTS_SQL),
    (S.stream_ingest_app_events, S.STREAM_INGEST_APP_EVENTS_SQL),
    (S.stream_event_type_counts, S.STREAM_EVENT_TYPE_COUNTS_SQL),
])
def test_event_streams_read_tables_stored_as_folders(spark, small_dir, scratch, query, sql):
    assert query(spark, scratch).isEmpty()
    read_table(spark, small_dir, "app_event").repartition(3).write.parquet(f"{scratch}/app_event.parquet")
    oracle.assert_same(query(spark, scratch), oracle.duck(small_dir), sql)


def test_order_stream_reads_tables_stored_as_folders(spark, small_dir, scratch):
    assert orders.stream_order_status(spark, scratch).isEmpty()
    read_table(spark, small_dir, "order_status_history").repartition(3).write.parquet(f"{scratch}/order_status_history.parquet")
    oracle.assert_same(orders.stream_order_status(spark, scratch), oracle.duck(small_dir), orders.STREAM_ORDER_STATUS_SQL)
