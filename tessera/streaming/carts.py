"""Abandoned carts, kept current as events stream in.

Each micro-batch stores its additions and purchases, then works out the carts of the
users it touches from all their stored events.  So events count at their own time
however late they arrive, and a late purchase withdraws a cart.  Everything is only
appended under the number of its batch: a batch that is written again after a crash
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.operators.sequence import ordered_scan
from tessera.plans.events import parsed
from tessera.runtime import fresh_output_dir
from tessera.sources.tables import arriving_files
from tessera.streaming.events import event_stream, existing

_STEPS = "event_id long, user_id long, ts timestamp_ntz, bought boolean, product_id long"
_CARTS = (
    "user_id long, opened_at timestamp_ntz, last_added_at timestamp_ntz, additions long, products long, "
    "bought_at timestamp_ntz, batch_id long"
)


def carts(steps: DataFrame, hours: int = 24) -> DataFrame:
    """The carts that additions and purchases form, with the first purchase after each.

    An addition opens a cart if it is its user's first step, follows a purchase or
    comes more than ``hours`` after the addition before.  A user's steps are numbered
    by scans that split them over tasks.
    """
    order = [F.col("ts").asc(), F.col("bought").asc(), F.col("event_id").asc()]
    placed = ordered_scan(steps, order, group_by=["user_id"]).select(*steps.columns, F.col("row_in_group").alias("_pos"))
    before = placed.select(
        "user_id", (F.col("_pos") + 1).alias("_pos"), F.col("ts").alias("_ts"), F.col("bought").alias("_bought")
    )
    late = F.col("ts") > F.col("_ts") + F.expr(f"INTERVAL {int(hours)} HOURS")
    opens = ~F.col("bought") & (F.col("_ts").isNull() | F.col("_bought") | late)
    flagged = placed.join(before, ["user_id", "_pos"], "left").select(*steps.columns, opens.cast("long").alias("_opens"))
    numbered = ordered_scan(flagged, order, group_by=["user_id"], sum_cols=["_opens"])
    added = F.when(~F.col("bought"), F.col("ts"))
    return numbered.where("cum__opens > 0").groupBy("user_id", "cum__opens").agg(
        F.min(added).alias("opened_at"), F.max(added).alias("last_added_at"), F.count(added).alias("additions"),
        F.count_distinct(F.when(~F.col("bought"), F.col("product_id"))).alias("products"),
        F.min(F.when(F.col("bought"), F.col("ts"))).alias("bought_at"),
    ).drop("cum__opens")


def _follow(out_dir: str, hours: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).cast("long").alias("batch_id")
        steps = parsed(batch).where("user_id is not null and type_key in ('add_to_cart', 'purchase')").select(
            "event_id", "user_id", "ts", (F.col("type_key") == "purchase").alias("bought"),
            J.get_int(F.col("_v"), "product_id").alias("product_id"),
        )
        steps.write.mode("append").parquet(f"{out_dir}/steps")
        users = steps.select("user_id").distinct()
        stored = spark.read.schema(_STEPS).parquet(f"{out_dir}/steps").join(users, "user_id", "left_semi")
        carts(stored.dropDuplicates(["event_id"]), hours).select("*", number).write.mode("append").parquet(f"{out_dir}/carts")
        users.select("user_id", number).write.mode("append").parquet(f"{out_dir}/users")
        # Last, so that readers see a batch when all of it is there.
        batch.agg(F.max("ts").alias("latest")).select("latest", number).write.mode("append").parquet(f"{out_dir}/batches")

    return run


def run_cart_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None,
    pattern: str = "app_event*.parquet", hours: int = 24,
) -> None:
    """Process every file that has arrived, resuming from the checkpoint."""
    (
        event_stream(spark, source_dir, pattern, files_per_batch).writeStream.foreachBatch(_follow(out_dir, hours))
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    )


def read_abandoned(spark: SparkSession, out_dir: str, hours: int = 24) -> DataFrame:
    """Carts without a purchase within ``hours`` after their last addition, once that
    time has passed in the stream."""
    batches = existing(spark, f"{out_dir}/batches", "latest timestamp_ntz, batch_id long")
    last, latest = batches.agg(F.max("batch_id"), F.max("latest")).first()
    users = existing(spark, f"{out_dir}/users", "user_id long, batch_id long").where(F.col("batch_id") <= last)
    current = existing(spark, f"{out_dir}/carts", _CARTS).join(
        users.groupBy("user_id").agg(F.max("batch_id").alias("batch_id")), ["user_id", "batch_id"]
    )
    deadline = F.col("last_added_at") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return (
        current.where((F.lit(latest).cast("timestamp_ntz") > deadline) & (F.col("bought_at").isNull() | (F.col("bought_at") > deadline)))
        .select("user_id", "opened_at", "last_added_at", "additions", "products").dropDuplicates(["user_id", "opened_at"])
    )


def stream_abandoned_carts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The abandoned carts after streaming the event files in ``data_dir``."""
    out_dir = out_dir or fresh_output_dir(spark, "stream_abandoned_carts")
    run_cart_stream(spark, arriving_files(data_dir, "app_event"), out_dir, pattern="*")
    return read_abandoned(spark, out_dir)


STREAM_ABANDONED_CARTS_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) event_id, ts, lower(trim(event_type)) AS kind,
             CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS j FROM app_event),
e AS (SELECT event_id, ts, kind = 'purchase' AS bought,
        CASE WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.product_id')::BIGINT END AS product_id,
        CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(j ->> '$.user_id', '[0-9]+')
             THEN TRY_CAST(j ->> '$.user_id' AS BIGINT) END AS user_id
      FROM d WHERE kind IN ('add_to_cart', 'purchase')),
p AS (SELECT *, lag(ts) OVER w AS pts, lag(bought) OVER w AS pb FROM e WHERE user_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, bought, event_id)),
a AS (SELECT *, sum((pts IS NULL OR pb OR ts > pts + INTERVAL 24 HOUR)::INT) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS cart
      FROM p WHERE NOT bought),
c AS (SELECT user_id, min(ts) AS opened_at, max(ts) AS last_added_at, count(*) AS additions, count(DISTINCT product_id) AS products
      FROM a GROUP BY user_id, cart)
SELECT * FROM c WHERE last_added_at + INTERVAL 24 HOUR < (SELECT max(ts) FROM app_event)
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.bought AND e.user_id = c.user_id AND e.ts BETWEEN c.last_added_at AND c.last_added_at + INTERVAL 24 HOUR)
"""
