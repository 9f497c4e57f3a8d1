"""Customer and assortment analyses of the shop: cohorts, baskets, merged
accounts, order flow and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.functions.numeric import rounded_ratio, seconds_between
from tessera.functions.text import norm
from tessera.plans.registry import attach_database
from tessera.runtime import cut_lineage, fresh_output_dir
from tessera.sources.store import write_together
from tessera.sources.tables import read_table


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total is missing or differs from their lines."""
    lines = (
        read_table(spark, data_dir, "order_item").groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_cents"))
    )
    orders = read_table(spark, data_dir, "shop_order").select("order_id", "total_cents")
    return (
        orders.join(lines, "order_id", "left").withColumn("lines_cents", F.coalesce("lines_cents", F.lit(0)))
        .where(~F.col("total_cents").eqNullSafe(F.col("lines_cents")))
        .select("order_id", "total_cents", "lines_cents", (F.col("total_cents") - F.col("lines_cents")).alias("difference_cents"))
    )


RECONCILE_ORDER_TOTALS_SQL = """
SELECT o.order_id, o.total_cents, coalesce(l.c, 0)::BIGINT AS lines_cents,
       (o.total_cents - coalesce(l.c, 0))::BIGINT AS difference_cents
FROM shop_order o LEFT JOIN (SELECT order_id, sum(quantity * unit_price) AS c FROM order_item GROUP BY 1) l USING (order_id)
WHERE o.total_cents IS DISTINCT FROM coalesce(l.c, 0)
"""


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products most often found in the same orders as each product.

    Each pair is counted once and then seen from both of its products.
    """
    bought = read_table(spark, data_dir, "order_item").where("quantity > 0").select("order_id", "product_id").distinct()
    once = (
        bought.join(bought.select("order_id", F.col("product_id").alias("partner_id")), "order_id")
        .where("product_id < partner_id").groupBy("product_id", "partner_id").agg(F.count("*").alias("orders_together"))
    )
    sides = F.array(F.struct("product_id", "partner_id"), F.struct(F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id")))
    pairs = once.select(F.explode(sides).alias("side"), "orders_together").select("side.*", "orders_together")
    best = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "partner_id")
    orders = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    return (
        pairs.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).join(orders, "product_id")
        .select("product_id", F.col("position").cast("long").alias("position"), "partner_id", "orders_together",
                (F.col("orders_together") / F.col("orders")).alias("share"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_item WHERE quantity > 0),
p AS (SELECT x.product_id, y.product_id AS partner_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id) AS position FROM p)
SELECT product_id, position, partner_id, orders_together,
       orders_together / (SELECT count(*) FROM b WHERE b.product_id = r.product_id) AS share
FROM r WHERE position <= 5
"""


def catalog_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and their price range per category and per brand, the brand
    taken from the JSON specs."""
    p = read_table(spark, data_dir, "product").select(
        norm("category").alias("category"), J.get_str(J.parse("specs"), "brand").alias("brand"), "price_cents"
    )

    # One row per category and brand first: how often a pair occurs is a number.
    pairs = p.groupBy("category", "brand").agg(
        F.count("*").alias("n"), F.sum("price_cents").alias("sum"), F.count("price_cents").alias("priced"),
        F.min("price_cents").alias("min"), F.max("price_cents").alias("max"),
    )

    def grouped(by: str, other: str, repeats: Column) -> DataFrame:
        member = F.when(F.col(other).isNotNull(), F.struct(F.col(other).alias("name"), repeats.cast("int").alias("times")))
        listed = F.transform(F.array_sort(F.collect_list(member)), lambda m: F.array_join(F.array_repeat(m["name"], m["times"]), ","))
        return pairs.groupBy(F.col(by).alias("group_value")).agg(
            F.sum("n").alias("products"), rounded_ratio(F.sum("sum"), F.nullif(F.sum("priced"), F.lit(0))).cast("long").alias("avg_price_cents"),
            F.min("min").alias("min_price_cents"), F.max("max").alias("max_price_cents"),
            F.nullif(F.array_join(listed, ","), F.lit("")).alias("members"),
        ).select(F.lit(by).alias("grouping"), "*")

    return grouped("category", "brand", F.lit(1)).union(grouped("brand", "category", F.col("n")))


CATALOG_BRAND_REPORT_SQL = """
WITH p AS (SELECT lower(trim(category)) AS category, price_cents,
             CASE WHEN json_valid(specs) AND json_type(specs) = 'OBJECT' AND json_type(specs, '$.brand') = 'VARCHAR'
                  THEN specs ->> '$.brand' END AS brand FROM product)
SELECT 'category' AS grouping, category AS group_value, count(*) AS products, round(avg(price_cents))::BIGINT AS avg_price_cents,
       min(price_cents) AS min_price_cents, max(price_cents) AS max_price_cents, string_agg(DISTINCT brand, ',' ORDER BY brand) AS members
FROM p GROUP BY category
UNION ALL
SELECT 'brand', brand, count(*), round(avg(price_cents))::BIGINT, min(price_cents), max(price_cents),
       string_agg(category, ',' ORDER BY category)
FROM p GROUP BY brand
"""


def shopper_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in
    each later one."""
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    active = read_table(spark, data_dir, "shop_order").select("customer_id", number.alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    size = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1)
    return (
        active.join(first, "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("active")).join(size, "cohort")
        .select(name.alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("long").alias("months_since"),
                "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))
    )


SHOPPER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM shop_order),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1), s AS (SELECT c, count(*) AS n FROM f GROUP BY 1)
SELECT strftime(f.c, '%Y-%m') AS cohort_month, date_diff('month', f.c, a.m) AS months_since, any_value(s.n) AS cohort_size,
       count(*) AS active, count(*) / any_value(s.n) AS retention
FROM a JOIN f USING (customer_id) JOIN s ON s.c = f.c GROUP BY f.c, a.m
"""


def merge_duplicate_shoppers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the accounts that share an email address into the one with the
    smallest id; store the remaining shoppers, the orders under their surviving
    accounts and which account went into which."""
    shopper, orders = read_table(spark, data_dir, "shopper"), read_table(spark, data_dir, "shop_order")
    key = norm("email")
    # Without an address an account stays alone.
    person = F.when(key != "", F.struct(key.alias("key"), F.lit(None).cast("long").alias("id"))).otherwise(
        F.struct(F.lit("").alias("key"), F.col("customer_id").alias("id"))
    )
    people = shopper.groupBy(person.alias("person")).agg(F.min("customer_id").alias("survivor_id"), F.count("*").alias("accounts"))
    accounts = cut_lineage(
        shopper.select("customer_id", person.alias("person"), key.alias("email_key")).join(people, "person").drop("person")
    )
    merged = accounts.where("customer_id <> survivor_id").select("customer_id", "survivor_id")
    out_dir = out_dir or fresh_output_dir(spark, "merge_duplicate_shoppers")
    kept = shopper.join(merged, "customer_id", "left_anti")
    moved = orders.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
    write_together({"shopper": kept, "shop_order": moved.select(*orders.columns), "merged": merged}, out_dir)
    spent = orders.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("total_cents").alias("cents"))
    return accounts.join(spent, "customer_id", "left").groupBy("survivor_id").agg(
        F.min_by("email_key", "customer_id").alias("email_key"), F.count("*").alias("accounts"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("cents"), F.lit(0)).alias("spend_cents"),
    ).withColumnRenamed("survivor_id", "customer_id")


MERGE_DUPLICATE_SHOPPERS_SQL = """
WITH s AS (SELECT *, lower(trim(email)) AS k,
             CASE WHEN lower(trim(email)) <> '' THEN min(customer_id) OVER (PARTITION BY lower(trim(email))) ELSE customer_id END AS survivor
           FROM shopper),
o AS (SELECT customer_id, count(*) AS n, sum(total_cents) AS c FROM shop_order GROUP BY 1)
SELECT s.survivor AS customer_id, min(k) AS email_key, count(*) AS accounts, coalesce(sum(o.n), 0)::BIGINT AS orders,
       coalesce(sum(o.c), 0)::BIGINT AS spend_cents
FROM s LEFT JOIN o USING (customer_id) GROUP BY s.survivor
"""

FLOW = ("pending", "processing", "shipped", "delivered")


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of ordering, how far orders got and how long they stayed in
    each status.  A stay ends when another status begins; the last one is open."""
    orders = read_table(spark, data_dir, "shop_order").select("order_id", F.date_format("order_date", "yyyy-MM").alias("month"))
    status = norm("status")
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, FLOW)), status), F.lit(0))
    history = read_table(spark, data_dir, "order_status_history").where("status is not null").select(
        "order_id", status.alias("status"), "changed_at", F.when(rank == 0, len(FLOW) + 1).otherwise(rank).alias("rank")
    )
    in_order = Window.partitionBy("order_id").orderBy("changed_at", "rank", "status")
    begun = history.withColumn("before", F.lag("status").over(in_order)).where(~F.col("status").eqNullSafe(F.col("before")))
    stays = begun.withColumn("seconds", seconds_between(F.lead("changed_at").over(in_order), "changed_at"))
    per_order = stays.groupBy("order_id").agg(
        *[F.max(F.col("status") == s).alias(f"{s}_seen") for s in FLOW],
        *[F.sum(F.when(F.col("status") == s, F.col("seconds"))).alias(f"{s}_seconds") for s in FLOW],
    )
    return orders.join(per_order, "order_id", "left").groupBy("month").agg(
        F.count("*").alias("orders"), *[F.count_if(f"{s}_seen").alias(s) for s in FLOW[1:]],
        *[(F.avg(f"{s}_seconds") / 3600).alias(f"{s}_hours") for s in FLOW],
    )


ORDER_STATUS_FUNNEL_SQL = """
WITH h AS (SELECT h.order_id, lower(trim(h.status)) AS s, changed_at,
             CASE lower(trim(h.status)) WHEN 'pending' THEN 1 WHEN 'processing' THEN 2 WHEN 'shipped' THEN 3 WHEN 'delivered' THEN 4 ELSE 5 END AS r
           FROM order_status_history h WHERE status IS NOT NULL),
b AS (SELECT *, lag(s) OVER w AS p FROM h WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, r, s)),
t AS (SELECT *, epoch_us(lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, r, s) - changed_at) / 3.6e9 AS h
      FROM b WHERE s IS DISTINCT FROM p),
o AS (SELECT order_id, bool_or(s = 'processing') AS f2, bool_or(s = 'shipped') AS f3, bool_or(s = 'delivered') AS f4,
        sum(h) FILTER (WHERE s = 'pending') AS h1, sum(h) FILTER (WHERE s = 'processing') AS h2,
        sum(h) FILTER (WHERE s = 'shipped') AS h3, sum(h) FILTER (WHERE s = 'delivered') AS h4 FROM t GROUP BY 1)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders, count(*) FILTER (WHERE f2) AS processing,
       count(*) FILTER (WHERE f3) AS shipped, count(*) FILTER (WHERE f4) AS delivered, avg(h1) AS pending_hours,
       avg(h2) AS processing_hours, avg(h3) AS shipped_hours, avg(h4) AS delivered_hours
FROM shop_order LEFT JOIN o USING (order_id) GROUP BY 1
"""


def monthly_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, users who viewed a page, then filled a cart, then purchased.

    Only the first moment of each step matters, so repeated events change
    nothing and no user's events are gathered.
    """
    v = J.parse("data")
    events = read_table(spark, data_dir, "app_event").select(
        F.date_format("ts", "yyyy-MM").alias("month"), J.get_id(v, "user_id").alias("user_id"), norm("event_type").alias("type"), "ts"
    ).where("user_id is not null")
    who = ["month", "user_id"]
    reached = events.where("type = 'page_view'").groupBy(who).agg(F.min("ts").alias("viewed"))
    for before, step, kind in (("viewed", "carted", "add_to_cart"), ("carted", "purchased", "purchase")):
        later = events.where(F.col("type") == kind).join(reached.select(*who, before), who).where(F.col("ts") >= F.col(before))
        reached = cut_lineage(reached.join(later.groupBy(who).agg(F.min("ts").alias(step)), who, "left"))
    steps = [F.count(s).alias(s) for s in ("viewed", "carted", "purchased")]
    return reached.groupBy("month").agg(*steps).withColumn("conversion", F.col("purchased") / F.col("viewed"))


MONTHLY_CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT date_trunc('month', ts) AS m, lower(trim(event_type)) AS t, ts,
             CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN
               CASE WHEN json_type(data, '$.user_id') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(data ->> '$.user_id', '[0-9]+')
                    THEN TRY_CAST(data ->> '$.user_id' AS BIGINT) END END AS u FROM app_event),
v AS (SELECT m, u, min(ts) AS a FROM e WHERE t = 'page_view' AND u IS NOT NULL GROUP BY 1, 2),
c AS (SELECT m, u, min(ts) AS b FROM e JOIN v USING (m, u) WHERE t = 'add_to_cart' AND ts >= a GROUP BY 1, 2),
p AS (SELECT m, u, min(ts) AS d FROM e JOIN c USING (m, u) WHERE t = 'purchase' AND ts >= b GROUP BY 1, 2)
SELECT strftime(m, '%Y-%m') AS month, count(a) AS viewed, count(b) AS carted, count(d) AS purchased, count(d) / count(a) AS conversion
FROM v LEFT JOIN c USING (m, u) LEFT JOIN p USING (m, u) GROUP BY m
"""


def cancelled_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and value of cancelled orders per city and product category.

    The tables are joined in the order that their statistics in the catalog make
    cheapest: few orders are cancelled, so the joins start from these.  The
    planner's settings hold for a session of this job alone.
    """
    planned = spark.newSession()
    planned.conf.set("spark.sql.cbo.enabled", "true")
    planned.conf.set("spark.sql.cbo.joinReorder.enabled", "true")
    db = attach_database(
        planned, "tessera_analyzed", data_dir, ("order_item", "product", "shopper", "shop_order"), analyze=True
    )
    lines = planned.sql(f"""
        SELECT s.city, p.category, i.quantity, i.quantity * i.unit_price AS cents
        FROM {db}.order_item i JOIN {db}.product p ON i.product_id = p.product_id
        JOIN {db}.shop_order o ON i.order_id = o.order_id JOIN {db}.shopper s ON o.customer_id = s.customer_id
        WHERE o.status = 'cancelled'
    """)
    return lines.groupBy(norm("city").alias("city"), norm("category").alias("category")).agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("cents").alias("value_cents")
    )


CANCELLED_REVENUE_BY_CITY_SQL = """
SELECT lower(trim(s.city)) AS city, lower(trim(p.category)) AS category, count(*) AS lines,
       sum(i.quantity)::BIGINT AS units, sum(i.quantity * i.unit_price)::BIGINT AS value_cents
FROM order_item i JOIN product p USING (product_id) JOIN shop_order o USING (order_id) JOIN shopper s USING (customer_id)
WHERE o.status = 'cancelled' GROUP BY 1, 2
"""
