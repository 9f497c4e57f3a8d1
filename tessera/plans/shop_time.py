"""Time-ordered shop analytics: running totals, neighbours, calendars and
stored monthly summaries.

Orderings over all orders (or over one shopper, who may own a large share of
them) use ``ordered_scan``, a segmented scan that never gathers an ordering
into one task.  Windows over small aggregates (days or months of a bounded
calendar) use Spark's window functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import seconds_between
from tessera.functions.text import full_name, money_text, norm, norm_or
from tessera.operators.sequence import ordered_scan, shift_join
from tessera.runtime import fresh_output_dir, kept_output_dir
from tessera.sources.store import read_current, write_version
from tessera.sources.tables import read_table

def order_time() -> list:
    """Time order of orders: order date, then order id."""
    return [F.col("order_date").asc(), F.col("order_id").asc()]


def _orders(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_order").select(*cols)


def order_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of order totals (NULL as 0) over all orders in time order."""
    scan = ordered_scan(_orders(spark, data_dir, "order_id", "order_date", "total_cents"), order_time(),
                        sum_cols=["total_cents"])
    return scan.select(
        "order_id", "order_date", "total_cents",
        F.col("row_in_group").alias("running_orders"),
        F.col("cum_total_cents").alias("running_cents"),
    )


ORDER_RUNNING_TOTAL_SQL = """
SELECT order_id, order_date, total_cents,
       row_number() OVER w AS running_orders,
       sum(coalesce(total_cents, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_cents
FROM shop_order WINDOW w AS (ORDER BY order_date, order_id)
"""


def shopper_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and running spend of each order within its shopper."""
    scan = ordered_scan(
        _orders(spark, data_dir, "order_id", "customer_id", "order_date", "total_cents"),
        order_time(), group_by=["customer_id"], sum_cols=["total_cents"],
    )
    return scan.select(
        "order_id", "customer_id", "order_date",
        F.col("row_in_group").alias("order_seq"),
        F.col("cum_total_cents").alias("running_cents"),
    )


SHOPPER_RUNNING_SPEND_SQL = """
SELECT order_id, customer_id, order_date, row_number() OVER w AS order_seq,
       sum(coalesce(total_cents, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_cents
FROM shop_order WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


def order_moving_average(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Mean of the non-NULL totals of each order and the ``rows - 1`` orders
    before it, in time order.

    Every total is sent to the positions it contributes to and averaged
    there: an aggregation on a unique position, so no ordering lands in one
    task.
    """
    scan = ordered_scan(_orders(spark, data_dir, "order_id", "order_date", "total_cents"), order_time())
    idx = scan.select("order_id", "order_date", "total_cents", F.col("row_in_group").alias("_pos"))
    spread = idx.select(
        F.explode(F.array(*[F.col("_pos") + F.lit(d) for d in range(rows)])).alias("_pos"), "total_cents"
    )
    means = spread.groupBy("_pos").agg(F.avg("total_cents").alias("moving_avg"))
    return idx.join(means, "_pos", "left").select("order_id", "order_date", "total_cents", "moving_avg")


ORDER_MOVING_AVERAGE_SQL = """
SELECT order_id, order_date, total_cents,
       avg(total_cents) OVER (ORDER BY order_date, order_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM shop_order
"""


def order_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional days since the previous order, over all orders."""
    scan = ordered_scan(_orders(spark, data_dir, "order_id", "order_date"), order_time())
    idx = scan.select("order_id", "order_date", F.col("row_in_group").alias("_pos"))
    prev = shift_join(idx, "_pos", 1, ["order_date"], "prev_")
    return prev.select(
        "order_id", "order_date",
        (seconds_between("order_date", "prev_order_date") / F.lit(86400.0)).alias("gap_days"),
    )


ORDER_GAP_DAYS_SQL = """
SELECT order_id, order_date,
       epoch_us(order_date - lag(order_date) OVER (ORDER BY order_date, order_id)) / 86400000000.0 AS gap_days
FROM shop_order
"""


def order_row_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A numbered message line per order in time order, as a cursor would print."""
    shopper = read_table(spark, data_dir, "shopper").select("customer_id", full_name().alias("customer_name"))
    orders = _orders(spark, data_dir, "order_id", "customer_id", "order_date", "total_cents").join(
        shopper, "customer_id", "left"
    )
    scan = ordered_scan(orders, order_time())
    message = F.concat(
        F.lit("Order #"), F.col("order_id").cast("string"), F.lit(" by "),
        F.coalesce("customer_name", F.lit("unknown")), F.lit(": "),
        F.coalesce(F.concat(F.lit("$"), money_text("total_cents")), F.lit("n/a")),
    )
    return scan.select(F.col("row_in_group").alias("line_no"), "order_id", message.alias("message"))


ORDER_ROW_MESSAGES_SQL = """
SELECT row_number() OVER (ORDER BY o.order_date, o.order_id) AS line_no, o.order_id,
       'Order #' || o.order_id || ' by ' || coalesce(s.first_name || ' ' || s.last_name, 'unknown') || ': ' ||
       coalesce('$' || CAST(CAST(o.total_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))::VARCHAR, 'n/a') AS message
FROM shop_order o LEFT JOIN shopper s USING (customer_id)
"""


# ------------------------------------------- windows over small aggregates


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "shop_order")
        .groupBy(F.to_date("order_date").alias("day"))
        .agg(F.coalesce(F.sum("total_cents"), F.lit(0)).alias("day_cents"))
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with the previous and next order day and an Up/Down/Same trend."""
    w = Window.orderBy("day")
    change = F.col("day_cents") - F.lag("day_cents").over(w)
    return (
        _daily(spark, data_dir)
        .select(
            "day", "day_cents",
            F.lag("day_cents").over(w).alias("prev_cents"),
            F.lead("day_cents").over(w).alias("next_cents"),
            change.alias("change"),
        )
        .withColumn(
            "trend",
            F.when(F.col("change") > 0, "Up").when(F.col("change") < 0, "Down").otherwise("Same"),
        )
    )


DAILY_REVENUE_TREND_SQL = """
WITH d AS (SELECT CAST(order_date AS DATE) AS day, coalesce(sum(total_cents), 0)::BIGINT AS day_cents
           FROM shop_order GROUP BY 1),
x AS (SELECT day, day_cents, lag(day_cents) OVER (ORDER BY day) AS prev_cents,
             lead(day_cents) OVER (ORDER BY day) AS next_cents FROM d)
SELECT day, day_cents, prev_cents, next_cents, day_cents - prev_cents AS change,
       CASE WHEN day_cents - prev_cents > 0 THEN 'Up' WHEN day_cents - prev_cents < 0 THEN 'Down' ELSE 'Same' END AS trend
FROM x
"""


def daily_revenue_row_offset(spark: SparkSession, data_dir: str, k: int = 365) -> DataFrame:
    """Daily revenue against the order day ``k`` rows earlier (a row offset)."""
    w = Window.orderBy("day")
    return _daily(spark, data_dir).select(
        "day", "day_cents",
        F.lag("day", k).over(w).alias("earlier_day"),
        F.lag("day_cents", k).over(w).alias("earlier_cents"),
        (F.col("day_cents") - F.lag("day_cents", k).over(w)).alias("diff"),
    )


DAILY_REVENUE_ROW_OFFSET_SQL = """
WITH d AS (SELECT CAST(order_date AS DATE) AS day, coalesce(sum(total_cents), 0)::BIGINT AS day_cents
           FROM shop_order GROUP BY 1)
SELECT day, day_cents, lag(day, 365) OVER (ORDER BY day) AS earlier_day,
       lag(day_cents, 365) OVER (ORDER BY day) AS earlier_cents,
       day_cents - lag(day_cents, 365) OVER (ORDER BY day) AS diff
FROM d
"""


def monthly_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals accumulated over time, per status and over all statuses."""
    monthly = (
        read_table(spark, data_dir, "shop_order")
        .groupBy(norm_or("status", "unknown").alias("status_key"), F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.coalesce(F.sum("total_cents"), F.lit(0)).alias("month_cents"))
    )
    run = Window.unboundedPreceding, Window.currentRow
    by_status = monthly.withColumn(
        "cum_status_cents",
        F.sum("month_cents").over(Window.partitionBy("status_key").orderBy("month").rowsBetween(*run)),
    )
    overall = (
        monthly.groupBy("month")
        .agg(F.sum("month_cents").alias("all_cents"))
        .select("month", F.sum("all_cents").over(Window.orderBy("month").rowsBetween(*run)).alias("cum_all_cents"))
    )
    return by_status.join(overall, "month").select(
        "status_key", "month", "month_cents", "cum_status_cents", "cum_all_cents"
    )


MONTHLY_CUMULATIVE_REVENUE_SQL = """
WITH m AS (SELECT coalesce(lower(trim(status)), 'unknown') AS status_key, strftime(order_date, '%Y-%m') AS month,
                  coalesce(sum(total_cents), 0) AS month_cents FROM shop_order GROUP BY 1, 2),
a AS (SELECT month, sum(sum(month_cents)) OVER (ORDER BY month) AS cum_all FROM m GROUP BY month)
SELECT m.status_key, m.month, m.month_cents::BIGINT AS month_cents,
       (sum(m.month_cents) OVER (PARTITION BY m.status_key ORDER BY m.month))::BIGINT AS cum_status_cents,
       a.cum_all::BIGINT AS cum_all_cents
FROM m JOIN a USING (month)
"""


def daily_order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free calendar over the order span with weekdays, weeks and order counts."""
    orders = read_table(spark, data_dir, "shop_order").select(F.to_date("order_date").alias("day"))
    span = orders.agg(F.min("day").alias("start"), F.max("day").alias("stop"))
    days = span.select("start", F.explode(F.sequence("start", "stop")).alias("day"))
    counts = orders.groupBy("day").agg(F.count(F.lit(1)).alias("orders"))
    day_number = (F.datediff("day", "start") + 1).cast("long")
    week_number = (F.floor((day_number - 1) / 7) + 1).cast("long")
    return (
        days.join(counts, "day", "left")
        .select(
            "day",
            F.date_format("day", "E").alias("weekday_name"),
            day_number.alias("day_number"),
            week_number.alias("week_number"),
            F.date_add("start", ((week_number - 1) * 7).cast("int")).alias("week_start"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
        )
    )


DAILY_ORDER_CALENDAR_SQL = """
WITH s AS (SELECT min(CAST(order_date AS DATE)) AS start, max(CAST(order_date AS DATE)) AS stop FROM shop_order),
d AS (SELECT CAST(g.day AS DATE) AS day, s.start FROM s, generate_series(s.start, s.stop, INTERVAL 1 DAY) g(day)),
c AS (SELECT CAST(order_date AS DATE) AS day, count(*) AS orders FROM shop_order GROUP BY 1)
SELECT d.day, strftime(d.day, '%a') AS weekday_name, (d.day - d.start + 1)::BIGINT AS day_number,
       ((d.day - d.start) // 7 + 1)::BIGINT AS week_number,
       d.start + CAST(7 * ((d.day - d.start) // 7) AS INTEGER) AS week_start, coalesce(c.orders, 0) AS orders
FROM d LEFT JOIN c USING (day)
"""


# ------------------------------------------------------ stored extracts


def monthly_sales_summary(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rebuild the stored monthly sales table in full and return it.

    Lines count when their order exists and is not cancelled (NULL status
    counts).  The new version replaces the previous one for every reader.
    """
    orders = read_table(spark, data_dir, "shop_order").where(
        ~F.coalesce(norm("status") == "cancelled", F.lit(False))
    ).select("order_id", F.date_format("order_date", "yyyy-MM").alias("month"))
    summary = (
        read_table(spark, data_dir, "order_item")
        .join(orders, "order_id")
        .groupBy("month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue_cents"),
        )
    )
    table_dir = table_dir or kept_output_dir(spark, "monthly_sales_summary", data_dir)
    write_version(summary.coalesce(1), table_dir)
    return read_current(spark, table_dir)


MONTHLY_SALES_SUMMARY_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS month, count(DISTINCT i.order_id) AS orders,
       sum(i.quantity)::BIGINT AS units, sum(i.quantity * i.unit_price)::BIGINT AS revenue_cents
FROM order_item i JOIN shop_order o USING (order_id)
WHERE NOT coalesce(lower(trim(o.status)) = 'cancelled', false)
GROUP BY 1
"""


def recent_orders_extract(
    spark: SparkSession, data_dir: str, since: str = "2025-07-01", out_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """A narrow copy of recent open orders keyed by normalized email.

    The extract is range-partitioned and sorted on ``email_key`` before it is
    written, so every file covers a narrow key range and a lookup by email
    reads only the files whose min/max statistics contain the key.  Order ids lie
    anywhere in that order, so each row group has a Bloom filter of its own ids: a
    lookup by order reads only the row groups that may hold it.
    """
    orders = read_table(spark, data_dir, "shop_order").where(
        (F.col("order_date") >= F.lit(f"{since} 00:00:00").cast("timestamp_ntz"))
        & norm("status").isin("pending", "processing")
    )
    shopper = read_table(spark, data_dir, "shopper").select("customer_id", norm("email").alias("email_key"))
    extract = orders.join(shopper, "customer_id", "left").select("order_id", "customer_id", "order_date", "email_key")
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_dir = out_dir or fresh_output_dir(spark, "recent_orders_extract")
    # The order id splits the orders of one busy shopper, or of none.
    # Ids hardly repeat: a dictionary of them would be as long as the column.
    lookup = {"parquet.bloom.filter.enabled#order_id": "true", "parquet.enable.dictionary#order_id": "false"}
    write_version(
        extract.repartitionByRange(n, "email_key", "order_id"), out_dir, sort_within=["email_key", "order_id"], options=lookup
    )
    return read_current(spark, out_dir)


RECENT_ORDERS_EXTRACT_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, lower(trim(s.email)) AS email_key
FROM shop_order o LEFT JOIN shopper s USING (customer_id)
WHERE o.order_date >= TIMESTAMP '2025-07-01 00:00:00' AND lower(trim(o.status)) IN ('pending', 'processing')
"""


def bucketed_order_join(
    spark: SparkSession, data_dir: str, buckets: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Store orders and lines bucketed and sorted by order id, then join them.

    Both tables are written with the same bucket count on ``order_id``, so
    every later join between them reads matching buckets side by side with
    no exchange of rows between workers.
    """
    import uuid

    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_dir = out_dir or fresh_output_dir(spark, "bucketed_order_join")
    tag = uuid.uuid4().hex[:12]
    names = {}
    sources = {
        "shop_order": read_table(spark, data_dir, "shop_order").select("order_id", "customer_id", "order_date"),
        "order_item": read_table(spark, data_dir, "order_item").select("item_id", "order_id", "quantity", "unit_price"),
    }
    for name, df in sources.items():
        table = f"tessera_bucketed_{name}_{tag}"
        (
            df.repartition(n, "order_id").write.bucketBy(n, "order_id").sortBy("order_id")
            .option("path", f"{out_dir}/{name}").mode("errorifexists").saveAsTable(table)
        )
        names[name] = table
    orders, lines = spark.table(names["shop_order"]), spark.table(names["order_item"])
    return lines.join(orders, "order_id").select(
        "item_id", "order_id", "customer_id", "order_date",
        (F.col("quantity") * F.col("unit_price")).alias("line_cents"),
    )


BUCKETED_ORDER_JOIN_SQL = """
SELECT i.item_id, i.order_id, o.customer_id, o.order_date, i.quantity * i.unit_price AS line_cents
FROM order_item i JOIN shop_order o USING (order_id)
"""
