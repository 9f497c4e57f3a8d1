"""Continuous event load and hourly event counts.

Both jobs read arriving Parquet files with a declared schema and write with
``foreachBatch`` into stores that double as their own deduplication index:

* a micro-batch first keeps one row per event_id, then drops the events the
  store already holds.  Copies of an event share its timestamp, so that
  lookup only reads the store partitions of the batch's dates (partition
  pruning), however far apart the copies arrive, and no state grows in the
  streaming engine;
* the stores are append-only, and a micro-batch that is replayed after a
  crash finds its rows already present and writes nothing new, so a restart
  from the checkpoint neither loses nor repeats events;
* there is no watermark: late rows, even days behind, are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.plans.events import EVENT_TYPES, classify
from tessera.runtime import fresh_output_dir
from tessera.sources.store import spread_for_partitioned_write
from tessera.sources.tables import SCHEMAS, arriving_files

STREAM_COLUMNS = (
    "event_id", "event_type", "ts", "event_date", "user_id", "product_id", "order_id", "quantity", "total", "data",
)


def event_stream(spark: SparkSession, source_dir: str, pattern: str = "app_event*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Raw events from Parquet files arriving in ``source_dir``, at any depth, whose
    own names match ``pattern``.  ``source_dir`` may hold wildcards."""
    reader = (
        spark.readStream.schema(SCHEMAS["app_event"])
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def existing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty until the first batch has written it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _batch_dates(batch: DataFrame) -> list:
    """The event dates a micro-batch touches.  Their number is bounded by the
    calendar, not by the rows, and as literals they prune the store's date
    partitions statically."""
    return [r[0] for r in batch.select("event_date").distinct().collect()]


_CLEAN_SCHEMA = (
    "event_id long, event_type string, ts timestamp_ntz, user_id long, product_id long, order_id long, "
    "quantity long, total decimal(18,2), data string, event_date date"
)
_QUARANTINE_SCHEMA = "event_id long, event_type string, ts timestamp_ntz, data string, reason string, event_date date"


def _ingest_batch(clean_dir: str, quarantine_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        c = classify(batch.dropDuplicates(["event_id"])).withColumn("event_date", F.to_date("ts")).persist()
        dates = _batch_dates(c)
        seen_clean = existing(spark, clean_dir, _CLEAN_SCHEMA).where(F.col("event_date").isin(dates)).select("event_id")
        seen_bad = existing(spark, quarantine_dir, _QUARANTINE_SCHEMA).where(F.col("event_date").isin(dates)).select("event_id")
        v = F.col("_v")
        from tessera.functions import json as J

        good = c.where(F.col("reason").isNull()).join(seen_clean, "event_id", "left_anti").select(
            "event_id", F.col("type_key").alias("event_type"), "ts", "user_id",
            J.get_int(v, "product_id").alias("product_id"), J.get_int(v, "order_id").alias("order_id"),
            J.get_int(v, "quantity").alias("quantity"), J.get_number(v, "total", "decimal(18,2)").alias("total"),
            "data", "event_date",
        )
        bad = c.where(F.col("reason").isNotNull()).join(seen_bad, "event_id", "left_anti").select(
            "event_id", "event_type", "ts", "data", "reason", "event_date"
        )
        spread_for_partitioned_write(good, "event_date").write.mode("append").partitionBy("event_date").parquet(clean_dir)
        spread_for_partitioned_write(bad, "event_date").write.mode("append").partitionBy("event_date").parquet(quarantine_dir)
        c.unpersist()

    return run


def run_ingest_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None, pattern: str = "app_event*.parquet"
) -> None:
    """Process every file that has arrived (then stop), resuming from the
    checkpoint under ``out_dir``."""
    q = (
        event_stream(spark, source_dir, pattern, files_per_batch)
        .writeStream.foreachBatch(_ingest_batch(f"{out_dir}/clean", f"{out_dir}/quarantine"))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return existing(spark, f"{out_dir}/clean", _CLEAN_SCHEMA).select(*STREAM_COLUMNS)


def stream_ingest_app_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The event load as a stream over the event files in ``data_dir``;
    returns the clean events written so far."""
    out_dir = out_dir or fresh_output_dir(spark, "stream_ingest_app_events")
    run_ingest_stream(spark, arriving_files(data_dir, "app_event"), out_dir, pattern="*")
    return read_ingested(spark, out_dir)


STREAM_INGEST_APP_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM app_event),
p AS (SELECT *, CASE WHEN json_valid(data) THEN data END AS j0 FROM d),
e AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM p)
SELECT event_id, lower(trim(event_type)) AS event_type, ts, CAST(ts AS DATE) AS event_date,
  CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.user_id')::BIGINT
       WHEN json_type(j, '$.user_id') = 'VARCHAR' AND regexp_full_match(j ->> '$.user_id', '[0-9]+')
       THEN TRY_CAST(j ->> '$.user_id' AS BIGINT) END AS user_id,
  CASE WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.product_id')::BIGINT END AS product_id,
  CASE WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.order_id')::BIGINT END AS order_id,
  CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.quantity')::BIGINT END AS quantity,
  CASE WHEN json_type(j, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.total' AS DECIMAL(18,2)) END AS total,
  data
FROM e WHERE j IS NOT NULL
  AND lower(trim(event_type)) IN ('page_view', 'add_to_cart', 'purchase', 'signup', 'login', 'search', 'logout')
"""

# ------------------------------------------------------------ hourly counts

_SEEN_SCHEMA = "event_id long, hour_start timestamp_ntz, event_type string, user_id long, event_date date"
_HOURLY_SCHEMA = "hour_start timestamp_ntz, event_type string, events long, users long, batch_id long"


def _hour(ts: str) -> Column:
    """The full hour of a wall time, whatever the session's time zone."""
    parts = [f(ts) for f in (F.year, F.month, F.dayofmonth, F.hour)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def _count_batch(seen_dir: str, hourly_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        c = classify(batch.dropDuplicates(["event_id"])).where(F.col("type_key").isin(*EVENT_TYPES))
        rows = c.select(
            "event_id", _hour("ts").alias("hour_start"),
            F.col("type_key").alias("event_type"), "user_id", F.to_date("ts").alias("event_date"),
        ).persist()
        dates = _batch_dates(rows)
        seen = existing(spark, seen_dir, _SEEN_SCHEMA).where(F.col("event_date").isin(dates))
        spread_for_partitioned_write(rows.join(seen.select("event_id"), "event_id", "left_anti"), "event_date").write.mode("append").partitionBy("event_date").parquet(seen_dir)
        touched = rows.select("hour_start", "event_type", "event_date").distinct()
        store = existing(spark, seen_dir, _SEEN_SCHEMA).where(F.col("event_date").isin(dates))
        counts = (
            store.join(touched, ["hour_start", "event_type", "event_date"], "left_semi")
            .groupBy("hour_start", "event_type")
            .agg(F.count_distinct("event_id").alias("events"), F.count_distinct("user_id").alias("users"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        counts.write.mode("append").parquet(hourly_dir)
        rows.unpersist()

    return run


def run_count_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None, pattern: str = "app_event*.parquet"
) -> None:
    q = (
        event_stream(spark, source_dir, pattern, files_per_batch)
        .writeStream.foreachBatch(_count_batch(f"{out_dir}/seen", f"{out_dir}/hourly"))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current hourly counts: the latest recomputation of each (hour, type)."""
    h = existing(spark, f"{out_dir}/hourly", _HOURLY_SCHEMA)
    return h.groupBy("hour_start", "event_type").agg(
        F.max_by(F.struct("events", "users"), F.col("batch_id")).alias("c")
    ).select("hour_start", "event_type", "c.events", "c.users")


def stream_event_type_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly distinct events and users per event type, kept current as the
    event files in ``data_dir`` stream in."""
    out_dir = out_dir or fresh_output_dir(spark, "stream_event_type_counts")
    run_count_stream(spark, arriving_files(data_dir, "app_event"), out_dir, pattern="*")
    return read_hourly(spark, out_dir)


STREAM_EVENT_TYPE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM app_event),
x AS (SELECT event_id, date_trunc('hour', ts) AS hour_start, lower(trim(event_type)) AS event_type,
        CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN
          CASE WHEN json_type(data, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.user_id')::BIGINT
               WHEN json_type(data, '$.user_id') = 'VARCHAR' AND regexp_full_match(data ->> '$.user_id', '[0-9]+')
               THEN TRY_CAST(data ->> '$.user_id' AS BIGINT) END END AS user_id
      FROM d WHERE lower(trim(event_type)) IN ('page_view', 'add_to_cart', 'purchase', 'signup', 'login', 'search', 'logout'))
SELECT hour_start, event_type, count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users FROM x GROUP BY 1, 2
"""
