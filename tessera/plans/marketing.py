"""Whom to address, what to offer and what to stock: customer scores, channels,
recommendations, forecasts, and the removal of inactive shoppers' data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.functions.numeric import seconds_between
from tessera.operators.sequence import ordered_scan
from tessera.plans.events import distinct_events, parsed
from tessera.runtime import cut_lineage, kept_output_dir
from tessera.sources.store import read_current, write_together
from tessera.sources.tables import read_table

#: Purchases whose candidates one task adds up: 100 times as many rows.
TASK_PURCHASES = 20_000
#: Catalogues up to this size are sent to all tasks with each product's likes, 3 KB
#: a product.  For larger ones, candidates go through a shuffle.
SENT_PRODUCTS = 50_000


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much every
    customer ordered, each by the share of customers with a lower value."""
    scored = read_table(spark, data_dir, "shop_order").groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count("*").alias("orders"),
        F.coalesce(F.sum("total_cents"), F.lit(0)).alias("spend_cents"),
    )
    for value, score in (("last_order", "recency"), ("orders", "frequency"), ("spend_cents", "monetary")):
        ranked = ordered_scan(scored, [F.col(value).asc(), F.col("customer_id").asc()], tie_by=[value])
        scored = ranked.select(*scored.columns, F.expr("1 + 5 * (rank_in_group - 1) div group_rows").alias(score))
    return scored


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(order_date) AS last_order, count(*) AS orders, coalesce(sum(total_cents), 0)::BIGINT AS spend_cents
           FROM shop_order GROUP BY 1)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER () AS monetary
FROM c
"""


def purchase_attribution(spark: SparkSession, data_dir: str, hours: int = 720) -> DataFrame:
    """Purchases and revenue per month and channel.

    A purchase belongs to the referrer of its user's latest page view that has one,
    if that is at most ``hours`` old.  The view is sought within the hour of the
    purchase, then among the last views of the user's earlier hours.  So a user with
    very many events is split by hour, and one row an hour is all that meets.
    """
    v = F.col("_v")
    channel = F.lower(F.btrim(J.get_str(v, "referrer"), F.lit(" \t\n\r\f\v")))
    view = F.when((F.col("type_key") == "page_view") & (channel != ""), F.struct("ts", "event_id", channel.alias("channel")))
    events = (
        parsed(distinct_events(spark, data_dir)).where("user_id is not null and type_key in ('page_view', 'purchase')")
        .select(
            "user_id", "ts", F.date_format("ts", "yyyy-MM-dd HH").alias("hour"), view.alias("view"),
            (F.col("type_key") == "purchase").alias("bought"), J.get_number(v, "total", "decimal(18,2)").alias("total"),
        ).where("bought or view is not null")
    )
    # Rows of one instant see each other's views.
    so_far = Window.partitionBy("user_id", "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = events.groupBy("user_id", "hour").agg(F.max("view").alias("last"), F.max("bought").alias("any_bought"))
    earlier = hourly.withColumn("earlier", F.max("last").over(before)).where("any_bought").select("user_id", "hour", "earlier")
    credited = (
        events.withColumn("within", F.max("view").over(so_far)).where("bought").join(earlier, ["user_id", "hour"])
        .withColumn("source", F.coalesce("within", "earlier"))
    )
    recent = F.col("ts") <= F.col("source.ts") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return credited.groupBy(
        F.substring("hour", 1, 7).alias("month"), F.when(recent, F.col("source.channel")).otherwise("none").alias("channel")
    ).agg(F.count("*").alias("purchases"), F.sum(F.coalesce("total", F.lit(0).cast("decimal(18,2)"))).alias("revenue"))


PURCHASE_ATTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) event_id, ts, lower(trim(event_type)) AS kind,
             CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS j FROM app_event),
e AS (SELECT *, CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(j ->> '$.user_id', '[0-9]+')
                     THEN TRY_CAST(j ->> '$.user_id' AS BIGINT) END AS u,
        CASE WHEN json_type(j, '$.referrer') = 'VARCHAR' THEN nullif(lower(trim(j ->> '$.referrer')), '') END AS channel FROM d),
c AS (SELECT p.event_id, p.ts, arg_max(v.channel, (v.ts, v.event_id)) AS channel,
        any_value(CASE WHEN json_type(p.j, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(p.j ->> '$.total' AS DECIMAL(18,2)) END) AS total
      FROM e p LEFT JOIN e v ON v.u = p.u AND v.kind = 'page_view' AND v.channel IS NOT NULL
                            AND v.ts BETWEEN p.ts - INTERVAL 720 HOUR AND p.ts
      WHERE p.kind = 'purchase' AND p.u IS NOT NULL GROUP BY 1, 2)
SELECT strftime(ts, '%Y-%m') AS month, coalesce(channel, 'none') AS channel, count(*) AS purchases, sum(coalesce(total, 0)) AS revenue
FROM c GROUP BY 1, 2
"""


def restock_forecast(spark: SparkSession, data_dir: str, days: int = 28, fade: float = 0.9) -> DataFrame:
    """Units of each active product expected in the next ``days``, and how many to
    reorder given the stock.

    The forecast is the mean of all past periods of that length.  Each counts
    ``fade`` times the one after it, so it follows trends but not single orders.
    """
    orders = read_table(spark, data_dir, "shop_order").select("order_id", "order_date")
    first, last = orders.agg(F.min("order_date"), F.max("order_date")).first()
    period = F.floor(seconds_between(F.lit(last).cast("timestamp_ntz"), F.col("order_date")) / (days * 86400))
    periods = 1 if first is None else max(1, (last - first).days // days)
    weights = sum(fade**i for i in range(periods))
    sold = (
        read_table(spark, data_dir, "order_item").where("quantity > 0").join(orders, "order_id")
        .where(period < periods).groupBy("product_id")
        .agg((F.sum(F.col("quantity") * F.pow(F.lit(fade), period)) / weights).alias("expected_units"))
    )
    stock = F.greatest(F.coalesce("stock_qty", F.lit(0)), F.lit(0))
    return (
        read_table(spark, data_dir, "product").where("is_active").select("product_id", "stock_qty")
        .join(sold, "product_id", "left").fillna(0.0, ["expected_units"])
        .withColumn("reorder_units", F.greatest(F.ceil("expected_units") - stock, F.lit(0)))
    )


def recommend_products(spark: SparkSession, data_dir: str, k: int = 10, neighbours: int = 100) -> DataFrame:
    """``k`` active products for every customer that they haven't bought.

    Products are alike if the same customers buy them (cosine of their buyers), and
    a product scores the sum of its likeness to what the customer bought, among the
    ``neighbours`` most alike of each.  Where that gives too few, the products with
    most buyers follow.  What one customer bought, and the list of all products, are
    bounded by the catalogue.
    """
    active = read_table(spark, data_dir, "product").where("is_active").select("product_id")
    bought = cut_lineage(
        read_table(spark, data_dir, "order_item").where("quantity > 0")
        .join(read_table(spark, data_dir, "shop_order").select("order_id", "customer_id"), "order_id")
        .select("customer_id", "product_id").where("product_id is not null").distinct()
    )
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    other = F.col("product_id").alias("other_id")
    both = (
        bought.join(bought.select("customer_id", other), "customer_id").where("product_id < other_id")
        .groupBy("product_id", "other_id").agg(F.count("*").alias("both"))
        .join(buyers, "product_id").join(buyers.select(other, F.col("buyers").alias("other_buyers")), "other_id")
        .withColumn("likeness", F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers")))
    )
    mirrored = both.select("product_id", "other_id", "likeness").union(both.select("other_id", "product_id", "likeness"))
    nearest = Window.partitionBy("product_id").orderBy(F.col("likeness").desc(), "other_id")
    alike = (
        mirrored.join(active.select(other), "other_id").withColumn("_near", F.row_number().over(nearest))
        .where(F.col("_near") <= neighbours).groupBy("product_id")
        .agg(F.collect_list(F.struct("other_id", "likeness")).alias("alike"))
    )
    if active.count() <= SENT_PRODUCTS:
        alike = F.broadcast(alike)
    # Each customer's candidates are many times what they bought, so they are made
    # and added up where the customer is.
    bought = bought.repartition(max(1, bought.count() // TASK_PURCHASES), "customer_id")
    itself = F.array(F.struct(other, F.lit(None).cast("double").alias("likeness")))
    candidates = F.concat(itself, F.coalesce("alike", F.array().cast("array<struct<other_id: bigint, likeness: double>>")))
    offers = (
        bought.join(alike, "product_id", "left").select("customer_id", F.inline(candidates))
        .groupBy("customer_id", "other_id").agg(F.sum("likeness").alias("score"), F.bool_or(F.isnull("likeness")).alias("owned"))
        .where("not owned")
    )
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "other_id")
    chosen = (
        offers.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).groupBy("customer_id")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "other_id"))), lambda x: x.other_id).alias("chosen"))
    )
    # One row that holds the ids of the catalogue.
    ranked = active.join(buyers, "product_id", "left").agg(
        F.array_sort(F.collect_list(F.struct((-F.coalesce("buyers", F.lit(0))).alias("rank"), "product_id"))).alias("popular")
    ).select(F.transform("popular", lambda x: x.product_id).alias("popular"))
    none = F.array().cast("array<bigint>")
    owned = bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("owned"))
    picks = owned.join(chosen, "customer_id", "left").withColumn("chosen", F.coalesce("chosen", none)).join(F.broadcast(ranked))
    rest = F.array_except("popular", F.concat("owned", "chosen"))
    filled = F.when(F.size("chosen") < k, F.slice(F.concat("chosen", rest), 1, k)).otherwise(F.col("chosen"))
    return picks.select("customer_id", F.posexplode(filled).alias("position", "product_id")).select(
        "customer_id", (F.col("position") + 1).cast("long").alias("position"), "product_id"
    )


def erase_inactive_shoppers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Erase the personal data of shoppers without an order since ``cutoff``.

    Writes ``shopper``, ``app_event`` and ``quarantine`` (events that can't be parsed
    and so may hold personal data) as one version of the set at ``out_dir``: readers
    see all of a run or nothing.  Shoppers who joined since ``cutoff`` stay.
    """
    out_dir = out_dir or kept_output_dir(spark, "erase_inactive_shoppers", data_dir)
    since = F.lit(cutoff).cast("timestamp_ntz")
    buying = (
        read_table(spark, data_dir, "shop_order").where(F.col("order_date") >= since)
        .select("customer_id").distinct().withColumn("_buys", F.lit(True))
    )
    shoppers = read_table(spark, data_dir, "shopper")
    idle = F.col("_buys").isNull() & F.coalesce(F.col("created_at") < since, F.lit(True))
    judged = shoppers.join(buying, "customer_id", "left").withColumn("erased", idle)
    personal = ("first_name", "last_name", "email", "phone", "city")
    kept = judged.select(*[F.when(~F.col("erased"), F.col(c)).alias(c) if c in personal else F.col(c) for c in shoppers.columns], "erased")

    events = read_table(spark, data_dir, "app_event")
    v = J.parse("data")
    user = F.when(J.field(v, "email").isNotNull(), J.get_id(v, "user_id"))
    readable = events.where(v.isNotNull()).withColumn("_user", user)
    # Only events that hold an address are matched with shoppers.
    gone = judged.where("erased").select(F.col("customer_id").alias("_user"), F.lit(True).alias("_gone"))
    matched = readable.where("_user is not null").join(gone, "_user", "left")
    cleaned = F.to_json(F.map_filter(F.from_json("data", "map<string,variant>"), lambda key, _: key != "email"))
    data = F.when(F.col("_gone"), cleaned).otherwise(F.col("data")).alias("data")
    untouched = readable.where("_user is null").select(*events.columns)
    write_together(
        {
            "shopper": kept,
            "app_event": matched.select("event_id", "event_type", "ts", data).unionByName(untouched),
            "quarantine": events.where(v.isNull()),
        },
        out_dir,
    )
    return read_current(spark, out_dir, name="shopper")


ERASE_INACTIVE_SHOPPERS_SQL = """
WITH s AS (SELECT *, coalesce(created_at < TIMESTAMP '2025-01-01', true) AND customer_id NOT IN
             (SELECT customer_id FROM shop_order WHERE order_date >= TIMESTAMP '2025-01-01') AS erased FROM shopper)
SELECT customer_id, CASE WHEN NOT erased THEN first_name END AS first_name, CASE WHEN NOT erased THEN last_name END AS last_name,
       CASE WHEN NOT erased THEN email END AS email, CASE WHEN NOT erased THEN phone END AS phone,
       CASE WHEN NOT erased THEN city END AS city, created_at, erased
FROM s
"""
