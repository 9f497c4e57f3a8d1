"""The current status of every order, kept up to date as changes stream in.

Each micro-batch appends one row per order it touches: its latest change and the
number of changes.  Reading the store merges them, so a late change never
replaces a later one.  A batch that is written again after a crash carries the
same number and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import norm
from tessera.runtime import fresh_output_dir
from tessera.sources.tables import SCHEMAS, arriving_files
from tessera.streaming.events import existing

_STATUS = "order_id long, current struct<changed_at: timestamp_ntz, history_id: long, status: string>, changes long, batch_id long"


def _append(store: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        change = F.struct("changed_at", "history_id", norm("status").alias("status"))
        (
            batch.where("status is not null").groupBy("order_id")
            .agg(F.max(change).alias("current"), F.count("*").alias("changes"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("append").parquet(store)
        )

    return run


def run_status_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None,
    pattern: str = "order_status_history*.parquet",
) -> None:
    """Process every file that has arrived, resuming from the checkpoint.

    Files count at any depth if their own names match ``pattern``; ``source_dir`` may
    hold wildcards.
    """
    reader = (
        spark.readStream.schema(SCHEMAS["order_status_history"])
        .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    (
        reader.parquet(source_dir).writeStream.foreachBatch(_append(f"{out_dir}/status"))
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    )


def read_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per order with its current status and number of changes."""
    return (
        existing(spark, f"{out_dir}/status", _STATUS).dropDuplicates(["order_id", "batch_id"])
        .groupBy("order_id").agg(F.max("current").alias("current"), F.sum("changes").alias("changes"))
        .select("order_id", "current.status", "current.changed_at", "changes")
    )


def stream_order_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The status of all orders after streaming the history in ``data_dir``."""
    out_dir = out_dir or fresh_output_dir(spark, "stream_order_status")
    run_status_stream(spark, arriving_files(data_dir, "order_status_history"), out_dir, pattern="*")
    return read_status(spark, out_dir)


STREAM_ORDER_STATUS_SQL = """
SELECT order_id, lower(trim(arg_max(status, (changed_at, history_id)))) AS status, max(changed_at) AS changed_at, count(*) AS changes
FROM order_status_history WHERE status IS NOT NULL GROUP BY order_id
"""
