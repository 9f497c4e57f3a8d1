"""Web-shop reports: filters, lookups, joins, aggregates and scalar work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.functions.numeric import least_strict, round_half_away, seconds_between
from tessera.functions.rules import DISCOUNTS, ladder, lookup
from tessera.functions.text import folded, full_name, money_text, norm, norm_or
from tessera.sources.tables import read_table

ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
STATUS_LABELS = {
    "pending": "Awaiting payment",
    "processing": "Being prepared",
    "shipped": "On the way",
    "delivered": "Completed",
    "cancelled": "Cancelled",
}


def _lines_amount() -> F.Column:
    return F.col("quantity") * F.col("unit_price")


# --------------------------------------------------------------- aggregates


def shop_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of whole-shop figures over orders and order lines."""
    o = read_table(spark, data_dir, "shop_order").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("total_cents").alias("orders_with_total"),
        F.sum("total_cents").alias("total_cents_sum"),
        F.avg("total_cents").alias("total_cents_avg"),
        F.min("total_cents").alias("total_cents_min"),
        F.max("total_cents").alias("total_cents_max"),
        (F.max("total_cents") - F.min("total_cents")).alias("total_cents_spread"),
        F.count_distinct("customer_id").alias("customers"),
    )
    i = read_table(spark, data_dir, "order_item").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products_sold"),
        F.sum("quantity").alias("units"),
    )
    return o.crossJoin(i)


SHOP_OVERVIEW_SQL = """
SELECT o.*, i.* FROM
 (SELECT count(*) AS orders, count(total_cents) AS orders_with_total,
         sum(total_cents)::BIGINT AS total_cents_sum, avg(total_cents) AS total_cents_avg,
         min(total_cents) AS total_cents_min, max(total_cents) AS total_cents_max,
         max(total_cents) - min(total_cents) AS total_cents_spread,
         count(DISTINCT customer_id) AS customers FROM shop_order) o,
 (SELECT count(*) AS lines, count(DISTINCT product_id) AS products_sold,
         sum(quantity)::BIGINT AS units FROM order_item) i
"""


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their total per calendar month."""
    return (
        read_table(spark, data_dir, "shop_order")
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_cents").alias("total_cents"),
            F.avg("total_cents").alias("avg_total_cents"),
        )
    )


ORDERS_BY_MONTH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
       sum(total_cents)::BIGINT AS total_cents, avg(total_cents) AS avg_total_cents
FROM shop_order GROUP BY 1
"""


def shopper_order_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper: orders by normalized status, delivered spend and delivery rate."""
    s = norm("status")
    return (
        read_table(spark, data_dir, "shop_order")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(s == "delivered").alias("delivered"),
            F.count_if(s == "cancelled").alias("cancelled"),
            F.count_if(s.isin("pending", "processing")).alias("open"),
            F.coalesce(F.sum(F.when(s == "delivered", F.col("total_cents"))), F.lit(0)).alias("delivered_cents"),
        )
        .withColumn("delivery_rate", F.col("delivered") / F.col("orders"))
    )


SHOPPER_ORDER_MIX_SQL = """
SELECT customer_id, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(status)) = 'delivered') AS delivered,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE lower(trim(status)) IN ('pending', 'processing')) AS open,
       coalesce(sum(total_cents) FILTER (WHERE lower(trim(status)) = 'delivered'), 0)::BIGINT AS delivered_cents,
       (count(*) FILTER (WHERE lower(trim(status)) = 'delivered'))::DOUBLE / count(*) AS delivery_rate
FROM shop_order GROUP BY customer_id
"""


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers per normalized city, with the number of stored spellings."""
    return (
        read_table(spark, data_dir, "shopper")
        .groupBy(norm("city").alias("city_key"))
        .agg(F.count(F.lit(1)).alias("shoppers"), F.count_distinct("city").alias("spellings"))
    )


DISTINCT_CITIES_SQL = """
SELECT lower(trim(city)) AS city_key, count(*) AS shoppers, count(DISTINCT city) AS spellings
FROM shopper GROUP BY 1
"""


def customer_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and spend per shopper, shoppers without orders included, sorted
    by spend (the number, never its text)."""
    per_customer = (
        read_table(spark, data_dir, "shop_order")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_cents").alias("spend_cents"))
    )
    shopper = read_table(spark, data_dir, "shopper")
    return (
        shopper.join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            full_name().alias("customer_name"),
            F.coalesce("order_count", F.lit(0)).alias("order_count"),
            F.coalesce("spend_cents", F.lit(0)).alias("spend_cents"),
        )
        .withColumn("spend_text", F.concat(F.lit("$"), money_text("spend_cents")))
        .orderBy(F.col("spend_cents").desc(), F.col("customer_id"))
    )


CUSTOMER_SPEND_REPORT_SQL = """
SELECT s.customer_id, s.first_name || ' ' || s.last_name AS customer_name,
       coalesce(o.n, 0) AS order_count, coalesce(o.spend, 0)::BIGINT AS spend_cents,
       '$' || CAST(CAST(coalesce(o.spend, 0) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))::VARCHAR AS spend_text
FROM shopper s LEFT JOIN (SELECT customer_id, count(*) AS n, sum(total_cents) AS spend
                          FROM shop_order GROUP BY customer_id) o USING (customer_id)
"""


def top_spenders_view(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` top-spending shoppers through a view defined over another
    view: the spend report is a temp view, the top list a view on it, and the
    outer query restates the sort because a view's order is not kept."""
    tag = abs(hash((data_dir, k))) % 10**10
    spend_view, top_view = f"tessera_spend_{tag}", f"tessera_top_spenders_{tag}"
    customer_spend_report(spark, data_dir).createOrReplaceTempView(spend_view)
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {top_view} AS "
        f"SELECT * FROM {spend_view} ORDER BY spend_cents DESC, customer_id LIMIT {int(k)}"
    )
    return spark.sql(f"SELECT * FROM {top_view} ORDER BY spend_cents DESC, customer_id")


TOP_SPENDERS_VIEW_SQL = """
SELECT * FROM (""" + CUSTOMER_SPEND_REPORT_SQL + """) ORDER BY spend_cents DESC, customer_id LIMIT 3
"""


def latest_order_per_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper with their most recent order (greatest date, then id).

    The latest order is picked with ``max_by`` in a grouped aggregate, which
    combines partially before the shuffle, so a shopper with a huge share of
    the orders costs no more than any other.
    """
    latest = (
        read_table(spark, data_dir, "shop_order")
        .groupBy("customer_id")
        .agg(
            F.max_by(
                F.struct("order_id", "order_date", "status"), F.struct("order_date", "order_id")
            ).alias("o")
        )
    )
    return read_table(spark, data_dir, "shopper").select("customer_id").join(latest, "customer_id", "left").select(
        "customer_id",
        F.col("o.order_id").alias("last_order_id"),
        F.col("o.order_date").alias("last_order_date"),
        F.col("o.status").alias("last_status"),
    )


LATEST_ORDER_PER_SHOPPER_SQL = """
SELECT s.customer_id, o.order_id AS last_order_id, o.order_date AS last_order_date, o.status AS last_status
FROM shopper s LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn
                 FROM shop_order) WHERE rn = 1) o USING (customer_id)
"""


def order_discount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: subtotal of its lines, tiered discount rate, discount and final total."""
    subtotal = (
        read_table(spark, data_dir, "order_item")
        .groupBy("order_id")
        .agg(F.sum(_lines_amount()).alias("subtotal_cents"))
    )
    orders = read_table(spark, data_dir, "shop_order").select("order_id", "customer_id")
    shopper = read_table(spark, data_dir, "shopper").select("customer_id", full_name().alias("customer"))
    rate = ladder("subtotal_cents", DISCOUNTS, "0.00").cast("decimal(3,2)")
    discount = F.round(F.col("subtotal_cents").cast("decimal(20,0)") * F.col("discount_rate"), 0).cast("long")
    return (
        subtotal.join(orders, "order_id")
        .join(shopper, "customer_id")
        .withColumn("discount_rate", rate)
        .withColumn("discount_cents", discount)
        .select(
            "order_id", "customer", "subtotal_cents", "discount_rate", "discount_cents",
            (F.col("subtotal_cents") - F.col("discount_cents")).alias("final_cents"),
        )
    )


ORDER_DISCOUNT_TIERS_SQL = """
WITH t AS (
  SELECT o.order_id, s.first_name || ' ' || s.last_name AS customer, l.sub::BIGINT AS subtotal_cents,
         CAST(CASE WHEN l.sub >= 50000 THEN 0.20 WHEN l.sub >= 20000 THEN 0.10
                   WHEN l.sub >= 10000 THEN 0.05 ELSE 0.00 END AS DECIMAL(3,2)) AS discount_rate
  FROM (SELECT order_id, sum(quantity * unit_price) AS sub FROM order_item GROUP BY order_id) l
  JOIN shop_order o USING (order_id) JOIN shopper s ON s.customer_id = o.customer_id)
SELECT order_id, customer, subtotal_cents, discount_rate,
       round(CAST(subtotal_cents AS DECIMAL(20,0)) * discount_rate, 0)::BIGINT AS discount_cents,
       subtotal_cents - round(CAST(subtotal_cents AS DECIMAL(20,0)) * discount_rate, 0)::BIGINT AS final_cents
FROM t
"""


def _year_lines(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Order lines of orders placed in ``year`` with their category key,
    month and amount.  The date filter is a range on the raw timestamp so
    that it reaches the Parquet scan."""
    orders = read_table(spark, data_dir, "shop_order").where(
        (F.col("order_date") >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz"))
        & (F.col("order_date") < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz"))
    )
    product = read_table(spark, data_dir, "product").select("product_id", "category")
    return (
        read_table(spark, data_dir, "order_item")
        .join(orders.select("order_id", "order_date"), "order_id")
        .join(product, "product_id")
        .select(
            norm_or("category", "unknown").alias("category_key"),
            F.month("order_date").alias("m"),
            _lines_amount().alias("amount"),
        )
    )


def monthly_category_revenue(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Revenue per category with one zero-filled column per month and a total."""
    lines = _year_lines(spark, data_dir, year)
    months = [
        F.coalesce(F.sum(F.when(F.col("m") == m, F.col("amount"))), F.lit(0)).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return lines.groupBy("category_key").agg(*months, F.sum("amount").alias("total"))


MONTHLY_CATEGORY_REVENUE_SQL = """
WITH l AS (
  SELECT coalesce(lower(trim(p.category)), 'unknown') AS category_key, month(o.order_date) AS m,
         i.quantity * i.unit_price AS amount
  FROM order_item i JOIN shop_order o USING (order_id) JOIN product p USING (product_id)
  WHERE year(o.order_date) = 2025)
SELECT category_key,
""" + ",\n".join(
    f"       coalesce(sum(amount) FILTER (WHERE m = {m}), 0)::BIGINT AS m{m:02d}" for m in range(1, 13)
) + """,
       sum(amount)::BIGINT AS total
FROM l GROUP BY category_key
"""


def category_quarter_unpivot(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Wide quarterly revenue per category turned into long rows, with each
    category's yearly total, best quarter and number of quarters with sales."""
    lines = _year_lines(spark, data_dir, year).withColumn("q", F.floor((F.col("m") - 1) / 3) + 1)
    quarters = ["q1", "q2", "q3", "q4"]
    wide = lines.groupBy("category_key").agg(
        *[F.sum(F.when(F.col("q") == i + 1, F.col("amount"))).alias(q) for i, q in enumerate(quarters)]
    )
    best_value = F.greatest(*[F.col(q) for q in quarters])
    best = None
    for q in quarters:
        cond = F.col(q) == best_value
        best = F.when(cond, F.lit(q)) if best is None else best.when(cond, F.lit(q))
    with_stats = wide.select(
        "*",
        F.aggregate(
            F.array(*[F.coalesce(F.col(q), F.lit(0)) for q in quarters]), F.lit(0).cast("long"), lambda a, x: a + x
        ).alias("year_total"),
        best.alias("best_quarter"),
        sum(F.when(F.col(q).isNotNull(), 1).otherwise(0) for q in quarters).cast("long").alias("quarters_with_sales"),
    )
    return with_stats.unpivot(
        ["category_key", "year_total", "best_quarter", "quarters_with_sales"], quarters, "quarter", "revenue"
    ).select("category_key", "quarter", "revenue", "year_total", "best_quarter", "quarters_with_sales")


CATEGORY_QUARTER_UNPIVOT_SQL = """
WITH l AS (
  SELECT coalesce(lower(trim(p.category)), 'unknown') AS category_key, quarter(o.order_date) AS q,
         i.quantity * i.unit_price AS amount
  FROM order_item i JOIN shop_order o USING (order_id) JOIN product p USING (product_id)
  WHERE year(o.order_date) = 2025),
w AS (
  SELECT category_key,
         sum(amount) FILTER (WHERE q = 1)::BIGINT AS q1, sum(amount) FILTER (WHERE q = 2)::BIGINT AS q2,
         sum(amount) FILTER (WHERE q = 3)::BIGINT AS q3, sum(amount) FILTER (WHERE q = 4)::BIGINT AS q4
  FROM l GROUP BY category_key),
u AS (
  SELECT category_key, 'q1' AS quarter, q1 AS revenue, 1 AS qi FROM w UNION ALL
  SELECT category_key, 'q2', q2, 2 FROM w UNION ALL
  SELECT category_key, 'q3', q3, 3 FROM w UNION ALL
  SELECT category_key, 'q4', q4, 4 FROM w)
SELECT category_key, quarter, revenue,
       (sum(revenue) OVER (PARTITION BY category_key))::BIGINT AS year_total,
       first_value(CASE WHEN revenue IS NOT NULL THEN quarter END) OVER (
           PARTITION BY category_key ORDER BY revenue DESC NULLS LAST, qi
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS best_quarter,
       count(revenue) OVER (PARTITION BY category_key) AS quarters_with_sales
FROM u
"""


def top_products_by_units(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the most units sold (ties by smaller id)."""
    units = (
        read_table(spark, data_dir, "order_item")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
        .orderBy(F.col("units").desc(), F.col("product_id"))
        .limit(k)
    )
    names = read_table(spark, data_dir, "product").select("product_id", "product_name")
    w = Window.orderBy(F.col("units").desc(), F.col("product_id"))
    return units.join(names, "product_id", "left").select(
        F.row_number().over(w).cast("long").alias("place"), "product_id", "product_name", "units"
    )


TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT row_number() OVER (ORDER BY u.units DESC, u.product_id) AS place, u.product_id, p.product_name, u.units
FROM (SELECT product_id, sum(quantity)::BIGINT AS units FROM order_item GROUP BY product_id
      ORDER BY units DESC, product_id LIMIT 10) u
LEFT JOIN product p USING (product_id)
"""


def latest_orders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most recent and the k largest orders, each list numbered 1..k."""
    orders = read_table(spark, data_dir, "shop_order").select("order_id", "order_date", "total_cents")
    latest_order = [F.col("order_date").desc(), F.col("order_id").desc()]
    largest_order = [F.col("total_cents").desc(), F.col("order_id").asc()]
    latest = orders.orderBy(*latest_order).limit(k).withColumn(
        "place", F.row_number().over(Window.orderBy(*latest_order))
    ).withColumn("list", F.lit("latest"))
    largest = orders.where(F.col("total_cents").isNotNull()).orderBy(*largest_order).limit(k).withColumn(
        "place", F.row_number().over(Window.orderBy(*largest_order))
    ).withColumn("list", F.lit("largest"))
    cols = ["list", F.col("place").cast("long").alias("place"), "order_id", "order_date", "total_cents"]
    return latest.select(*cols).unionByName(largest.select(*cols))


LATEST_ORDERS_SQL = """
SELECT 'latest' AS list, row_number() OVER (ORDER BY order_date DESC, order_id DESC) AS place,
       order_id, order_date, total_cents
FROM (SELECT * FROM shop_order ORDER BY order_date DESC, order_id DESC LIMIT 20)
UNION ALL
SELECT 'largest', row_number() OVER (ORDER BY total_cents DESC, order_id), order_id, order_date, total_cents
FROM (SELECT * FROM shop_order WHERE total_cents IS NOT NULL ORDER BY total_cents DESC, order_id LIMIT 20)
"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of order totals per month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is one partial aggregation; each returned value is an actual total.
    """
    q = F.percentile_approx("total_cents", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        read_table(spark, data_dir, "shop_order")
        .where(F.col("total_cents").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "month", "orders",
            *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
        )
    )


# ------------------------------------------------------ filters and lookups


def orders_in_window(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = "2025-03-31",
    statuses: Sequence[str] = ("shipped", "delivered"),
    min_total: int = 10000,
    max_total: int = 100000,
) -> DataFrame:
    """Orders placed on calendar dates start..end (inclusive) with an exact
    status from the list and a total in [min_total, max_total].  Every
    predicate is on a raw column, so all of them reach the Parquet scan."""
    lo = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return read_table(spark, data_dir, "shop_order").where(
        (F.col("order_date") >= lo)
        & (F.col("order_date") < hi)
        & F.col("status").isin(*statuses)
        & F.col("total_cents").between(min_total, max_total)
    ).select("order_id", "customer_id", "order_date", "status", "total_cents")


ORDERS_IN_WINDOW_SQL = """
SELECT order_id, customer_id, order_date, status, total_cents FROM shop_order
WHERE CAST(order_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  AND status IN ('shipped', 'delivered') AND total_cents BETWEEN 10000 AND 100000
"""


def shopper_name_search(
    spark: SparkSession, data_dir: str, fragment: str = "ka", mode: str = "contains"
) -> DataFrame:
    """Shoppers whose last name starts with, ends with, contains or does not
    contain a literal fragment, ignoring case."""
    name = folded("last_name")
    frag = folded(F.lit(fragment))
    conds = {
        "prefix": name.startswith(frag),
        "suffix": name.endswith(frag),
        "contains": name.contains(frag),
        "not_contains": ~name.contains(frag),
    }
    if mode not in conds:
        raise ValueError(f"mode must be one of {sorted(conds)}")
    return read_table(spark, data_dir, "shopper").where(conds[mode]).select(
        "customer_id", "first_name", "last_name", "email"
    )


SHOPPER_NAME_SEARCH_SQL = """
SELECT customer_id, first_name, last_name, email FROM shopper
WHERE contains(replace(replace(lower(last_name), 'ß', 'ss'), 'ς', 'σ'), 'ka')
"""


def shoppers_missing_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers with no phone recorded (NULL; an empty phone is recorded)."""
    return read_table(spark, data_dir, "shopper").where(F.col("phone").isNull()).select(
        "customer_id", full_name().alias("customer_name"), "email"
    )


SHOPPERS_MISSING_PHONE_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS customer_name, email FROM shopper WHERE phone IS NULL
"""


def shopper_by_email(spark: SparkSession, data_dir: str, addresses: Sequence[str] | None = None) -> DataFrame:
    """Shoppers matching each address, ignoring case and surrounding spaces.

    Without ``addresses`` the lookup list is the upper-cased emails of the
    five shoppers with the smallest ids.  The address list is small by
    construction and is broadcast to the shopper scan.
    """
    shopper = read_table(spark, data_dir, "shopper")
    if addresses is None:
        wanted = shopper.orderBy("customer_id").limit(5).select(F.upper("email").alias("address")).distinct()
    else:
        wanted = spark.createDataFrame([(a,) for a in set(addresses)], "address string")
    return (
        F.broadcast(wanted)
        .join(shopper, norm("address") == norm("email"))
        .select("address", "customer_id", "email")
    )


SHOPPER_BY_EMAIL_SQL = """
WITH a AS (SELECT DISTINCT address FROM (SELECT upper(email) AS address FROM shopper ORDER BY customer_id LIMIT 5))
SELECT a.address, s.customer_id, s.email FROM a JOIN shopper s
  ON lower(trim(a.address)) = lower(trim(s.email))
"""


def order_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status label by exact code, size band by total, open flag and priority."""
    size = ladder("total_cents", [(100000, "large"), (20000, "medium")], "small")
    is_open = F.coalesce(F.col("status").isin("pending", "processing"), F.lit(False))
    return (
        read_table(spark, data_dir, "shop_order")
        .select(
            "order_id",
            lookup("status", STATUS_LABELS).alias("status_label"),
            size.alias("size_band"),
            is_open.alias("is_open"),
        )
        .withColumn(
            "priority",
            F.when(F.col("is_open"), F.when(F.col("size_band") == "large", "rush").otherwise("normal")),
        )
    )


ORDER_STATUS_LABELS_SQL = """
SELECT order_id,
  CASE status WHEN 'pending' THEN 'Awaiting payment' WHEN 'processing' THEN 'Being prepared'
              WHEN 'shipped' THEN 'On the way' WHEN 'delivered' THEN 'Completed'
              WHEN 'cancelled' THEN 'Cancelled' END AS status_label,
  CASE WHEN total_cents >= 100000 THEN 'large' WHEN total_cents >= 20000 THEN 'medium' ELSE 'small' END AS size_band,
  coalesce(status IN ('pending', 'processing'), false) AS is_open,
  CASE WHEN coalesce(status IN ('pending', 'processing'), false)
       THEN CASE WHEN total_cents >= 100000 THEN 'rush' ELSE 'normal' END END AS priority
FROM shop_order
"""


# ------------------------------------------------------------------- joins


def order_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined with their order, shopper and product."""
    orders = read_table(spark, data_dir, "shop_order").select("order_id", "order_date", "customer_id")
    shopper = read_table(spark, data_dir, "shopper").select("customer_id", full_name().alias("customer_name"))
    product = read_table(spark, data_dir, "product").select("product_id", "product_name")
    return (
        read_table(spark, data_dir, "order_item")
        .join(orders, "order_id")
        .join(shopper, "customer_id")
        .join(product, "product_id")
        .select(
            "item_id", "order_id", "order_date", "customer_id", "customer_name", "product_name",
            "quantity", "unit_price", _lines_amount().alias("line_cents"),
        )
    )


ORDER_LINE_DETAIL_SQL = """
SELECT i.item_id, i.order_id, o.order_date, o.customer_id, s.first_name || ' ' || s.last_name AS customer_name,
       p.product_name, i.quantity, i.unit_price, i.quantity * i.unit_price AS line_cents
FROM order_item i JOIN shop_order o USING (order_id) JOIN shopper s ON s.customer_id = o.customer_id
JOIN product p ON p.product_id = i.product_id
"""


# ----------------------------------------------------------- scalar work


def shopper_contact_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact fields per shopper: names, case forms, lengths, email domain,
    phone without spaces and a fixed-width card line."""
    name = full_name()
    at = F.instr(F.col("email"), "@")
    return read_table(spark, data_dir, "shopper").select(
        "customer_id",
        name.alias("full_name"),
        F.upper("last_name").alias("upper_last"),
        F.lower("last_name").alias("lower_last"),
        F.char_length(name).cast("long").alias("name_length"),
        F.when(at > 0, norm(F.expr("substr(email, instr(email, '@') + 1)"))).alias("email_domain"),
        F.regexp_replace("phone", " ", "").alias("phone_digits"),
        F.concat(F.rpad(name, F.greatest(F.lit(20), F.char_length(name)), " "), F.lit(" "), F.coalesce("city", F.lit("-"))).alias("card"),
    )


SHOPPER_CONTACT_CARD_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name, upper(last_name) AS upper_last,
       lower(last_name) AS lower_last, length(first_name || ' ' || last_name) AS name_length,
       CASE WHEN instr(email, '@') > 0 THEN lower(trim(substr(email, instr(email, '@') + 1))) END AS email_domain,
       replace(phone, ' ', '') AS phone_digits,
       rpad(first_name || ' ' || last_name, greatest(20, length(first_name || ' ' || last_name))::INTEGER, ' ')
         || ' ' || coalesce(city, '-') AS card
FROM shopper
"""


def order_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money arithmetic per order line, exact on integers and decimals."""
    gross = _lines_amount()
    product = read_table(spark, data_dir, "product").select("product_id", "price_cents", "stock_qty")
    return (
        read_table(spark, data_dir, "order_item")
        .join(product, "product_id")
        .select("item_id", "quantity", "unit_price", "price_cents", "stock_qty", gross.alias("gross_cents"))
        .select(
            "item_id",
            "gross_cents",
            F.round(F.col("gross_cents").cast("decimal(38,0)") * 18 / 100, 0).cast("long").alias("tax_cents"),
            F.abs(F.col("price_cents") - F.col("unit_price")).alias("price_gap"),
            F.expr("gross_cents div 100").alias("gross_units"),
            (F.col("gross_cents") - F.expr("gross_cents div 100") * 100).alias("rem_cents"),
            least_strict("quantity", "stock_qty", F.lit(10).cast("long")).alias("capped_qty"),
            money_text("gross_cents").alias("gross_text"),
        )
    )


ORDER_LINE_AMOUNTS_SQL = """
SELECT i.item_id, i.quantity * i.unit_price AS gross_cents,
       round(CAST(i.quantity * i.unit_price AS DECIMAL(38,0)) * 18 / 100, 0)::BIGINT AS tax_cents,
       abs(p.price_cents - i.unit_price) AS price_gap,
       CAST(trunc((i.quantity * i.unit_price) / 100) AS BIGINT) AS gross_units,
       (i.quantity * i.unit_price) - 100 * CAST(trunc((i.quantity * i.unit_price) / 100) AS BIGINT) AS rem_cents,
       CASE WHEN i.quantity IS NULL OR p.stock_qty IS NULL THEN NULL ELSE least(i.quantity, p.stock_qty, 10) END AS capped_qty,
       CAST(CAST(i.quantity * i.unit_price AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))::VARCHAR AS gross_text
FROM order_item i JOIN product p USING (product_id)
"""


def shopper_sample_bucket(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 17) -> DataFrame:
    """A repeatable pseudo-random bucket 0..n-1 per shopper.

    The bucket is a hash of (seed, customer_id), so it never depends on
    partitioning or run order; ``bucket = 0`` is a 1/n sample.
    """
    return read_table(spark, data_dir, "shopper").select(
        "customer_id", F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(n)).alias("bucket")
    )


def sample_bucket(buckets: DataFrame, bucket: int = 0) -> DataFrame:
    """The sample: rows of one bucket."""
    return buckets.where(F.col("bucket") == bucket)


def shopper_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults for missing shopper and product values, and sentinels to NULL."""
    s = read_table(spark, data_dir, "shopper").select(
        F.lit("shopper").alias("kind"),
        F.col("customer_id").alias("id"),
        F.when(F.col("phone").isNull() | (F.trim("phone") == ""), F.col("email"))
        .otherwise(F.col("phone"))
        .alias("contact"),
        F.coalesce("city", F.lit("Istanbul")).alias("city_or_default"),
        F.lit(None).cast("long").alias("stock_or_zero"),
        F.lit(None).cast("boolean").alias("active_flag"),
        F.lit(None).cast("long").alias("price_or_null"),
    )
    p = read_table(spark, data_dir, "product").select(
        F.lit("product").alias("kind"),
        F.col("product_id").alias("id"),
        F.lit(None).cast("string").alias("contact"),
        F.lit(None).cast("string").alias("city_or_default"),
        F.coalesce("stock_qty", F.lit(0)).alias("stock_or_zero"),
        F.coalesce("is_active", F.lit(True)).alias("active_flag"),
        F.nullif("price_cents", F.lit(0)).alias("price_or_null"),
    )
    return s.unionByName(p)


SHOPPER_DEFAULTS_SQL = """
SELECT 'shopper' AS kind, customer_id AS id,
       CASE WHEN phone IS NULL OR trim(phone) = '' THEN email ELSE phone END AS contact,
       coalesce(city, 'Istanbul') AS city_or_default, NULL::BIGINT AS stock_or_zero,
       NULL::BOOLEAN AS active_flag, NULL::BIGINT AS price_or_null FROM shopper
UNION ALL
SELECT 'product', product_id, NULL, NULL, coalesce(stock_qty, 0), coalesce(is_active, true),
       nullif(price_cents, 0) FROM product
"""


def order_date_parts(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Calendar parts, shifted dates and whole-day age of each order."""
    now = F.lit(as_of).cast("timestamp_ntz")
    d = F.to_date("order_date")
    return read_table(spark, data_dir, "shop_order").select(
        "order_id",
        F.date_format("order_date", "yyyy").alias("year"),
        F.date_format("order_date", "MM").alias("month"),
        F.date_format("order_date", "dd").alias("day"),
        (F.dayofweek("order_date") - 1).cast("long").alias("weekday"),
        F.date_add(d, 7).alias("plus_7_days"),
        F.trunc(d, "month").alias("month_start"),
        F.add_months(d, -1).alias("minus_1_month"),
        (seconds_between(now, "order_date") / 86_400).cast("long").alias("age_days"),
        F.to_date(now).alias("as_of_date"),
    )


ORDER_DATE_PARTS_SQL = """
SELECT order_id, strftime(order_date, '%Y') AS year, strftime(order_date, '%m') AS month,
       strftime(order_date, '%d') AS day, dayofweek(order_date)::BIGINT AS weekday,
       CAST(order_date AS DATE) + 7 AS plus_7_days, date_trunc('month', order_date)::DATE AS month_start,
       CAST(CAST(order_date AS DATE) - INTERVAL 1 MONTH AS DATE) AS minus_1_month,
       CAST(trunc(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - order_date) / 86400000000) AS BIGINT) AS age_days,
       DATE '2026-01-01' AS as_of_date
FROM shop_order
"""


# ------------------------------------------------------------- JSON work


def product_spec_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields from mixed spec documents, filters and price per GB."""
    v = J.parse("specs")
    p = read_table(spark, data_dir, "product").select(
        "product_id",
        "price_cents",
        J.get_str(v, "brand").alias("brand"),
        J.get_int(v, "storage").alias("storage"),
        J.get_int(v, "ram").alias("ram"),
        J.get_number(v, "screen", "double").alias("screen"),
        J.get_bool(v, "5g").alias("has_5g"),
        J.is_object(v).alias("spec_ok"),
    )
    per_gb = F.when(
        F.col("storage") != 0,
        round_half_away(F.col("price_cents").cast("decimal(20,0)") / F.col("storage"), 2).cast("double"),
    )
    return p.select(
        "product_id", "brand", "storage", "ram", "screen", "has_5g", "spec_ok",
        per_gb.alias("cents_per_gb"),
        F.coalesce(F.col("has_5g") & (F.col("screen") >= 6.5), F.lit(False)).alias("big_phone"),
    )


PRODUCT_SPEC_FIELDS_SQL = """
WITH p AS (
  SELECT product_id, price_cents, CASE WHEN json_valid(specs) THEN specs END AS j FROM product),
f AS (
  SELECT product_id, price_cents,
         CASE WHEN json_type(j, '$.brand') = 'VARCHAR' THEN j ->> '$.brand' END AS brand,
         CASE WHEN json_type(j, '$.storage') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.storage')::BIGINT END AS storage,
         CASE WHEN json_type(j, '$.ram') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.ram')::BIGINT END AS ram,
         CASE WHEN json_type(j, '$.screen') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.screen')::DOUBLE END AS screen,
         CASE WHEN json_type(j, '$."5g"') = 'BOOLEAN' THEN (j ->> '$."5g"')::BOOLEAN END AS has_5g,
         coalesce(json_type(j) = 'OBJECT', false) AS spec_ok
  FROM p)
SELECT product_id, brand, storage, ram, screen, has_5g, spec_ok,
       CASE WHEN storage <> 0 THEN round(CAST(price_cents AS DECIMAL(20,0)) / storage, 2)::DOUBLE END AS cents_per_gb,
       coalesce(has_5g AND screen >= 6.5, false) AS big_phone
FROM f
"""


def product_spec_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit spec documents: set warranty, add color if absent, double an
    integer ram, remove cpu; every other key keeps its value and JSON type.

    The document is handled as ``map<string, variant>`` so unknown keys and
    JSON nulls survive the round trip.
    """
    m0 = F.from_json(F.col("specs"), "map<string,variant>")
    set_warranty = F.map_concat(
        F.map_filter(m0, lambda k, _: k != "warranty"), F.create_map(F.lit("warranty"), F.parse_json(F.lit("2")))
    )
    with_color = F.when(F.map_contains_key(set_warranty, "color"), set_warranty).otherwise(
        F.map_concat(set_warranty, F.create_map(F.lit("color"), F.parse_json(F.lit('"black"'))))
    )
    doubled = F.transform_values(
        with_color,
        lambda k, v: F.when(
            (k == "ram") & (J.json_kind(v) == "integer"),
            F.parse_json((F.try_variant_get(v, "$", "bigint") * 2).cast("string")),
        ).otherwise(v),
    )
    removed = F.map_filter(doubled, lambda k, _: k != "cpu")
    ok = J.is_object(J.parse("specs"))
    return read_table(spark, data_dir, "product").select(
        "product_id",
        ok.alias("edited"),
        F.when(ok, F.to_json(removed)).otherwise(F.col("specs")).alias("new_specs"),
    )


PRODUCT_SPEC_EDIT_SQL = """
WITH p AS (
  SELECT product_id, specs,
         coalesce(CASE WHEN json_valid(specs) THEN json_type(specs) = 'OBJECT' END, false) AS ok FROM product),
a AS (SELECT product_id, specs, ok,
             CASE WHEN ok THEN json_merge_patch(specs, '{"warranty": 2}') END AS s1 FROM p),
b AS (SELECT *, CASE WHEN ok AND NOT json_exists(s1, '$.color')
                     THEN json_merge_patch(s1, '{"color": "black"}') ELSE s1 END AS s2 FROM a),
c AS (SELECT *, CASE WHEN ok AND json_type(s2, '$.ram') IN ('BIGINT', 'UBIGINT')
                     THEN json_merge_patch(s2, json_object('ram', (s2 ->> '$.ram')::BIGINT * 2)) ELSE s2 END AS s3 FROM b)
SELECT product_id, ok AS edited,
       CASE WHEN ok THEN json_merge_patch(s3, '{"cpu": null}')::VARCHAR ELSE specs END AS new_specs
FROM c
"""


def product_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each tag over all products and the products carrying it."""
    tags = F.from_json(F.col("tags"), "array<string>")
    return (
        read_table(spark, data_dir, "product")
        .select("product_id", F.explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("product_id").alias("products"))
    )


PRODUCT_TAG_FREQUENCY_SQL = """
WITH t AS (
  SELECT product_id, unnest(CAST(tags AS VARCHAR[])) AS tag
  FROM (SELECT product_id, CASE WHEN json_valid(tags) AND json_type(CASE WHEN json_valid(tags) THEN tags END) = 'ARRAY'
                                THEN tags END AS tags FROM product)
  WHERE tags IS NOT NULL)
SELECT tag, count(*) AS occurrences, count(DISTINCT product_id) AS products FROM t GROUP BY tag
"""


def products_with_tag(spark: SparkSession, data_dir: str, tag: str = "bestseller") -> DataFrame:
    """Products whose tag array holds ``tag`` exactly (case as stored), with
    the length of their tag array."""
    tags = F.from_json(F.col("tags"), "array<string>")
    return (
        read_table(spark, data_dir, "product")
        .select("product_id", "product_name", tags.alias("_t"))
        .where(F.array_contains("_t", tag))
        .select("product_id", "product_name", F.size("_t").cast("long").alias("tag_count"))
    )


PRODUCTS_WITH_TAG_SQL = """
SELECT product_id, product_name, len(t)::BIGINT AS tag_count FROM (
  SELECT product_id, product_name, CAST(CASE WHEN json_valid(tags) AND json_type(CASE WHEN json_valid(tags) THEN tags END) = 'ARRAY'
                                             THEN tags END AS VARCHAR[]) AS t FROM product)
WHERE list_contains(t, 'bestseller')
"""


def product_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product measures as (product, measure, value) rows, NULLs kept."""
    return read_table(spark, data_dir, "product").unpivot(
        ["product_id"], ["price_cents", "stock_qty"], "measure", "value"
    )


JSON_COLUMNS = {"product_spec_edit": ("new_specs",)}

PRODUCT_MEASURES_LONG_SQL = """
SELECT product_id, 'price_cents' AS measure, price_cents AS value FROM product
UNION ALL SELECT product_id, 'stock_qty', stock_qty FROM product
"""
