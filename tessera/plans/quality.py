"""Data quality: row rules, duplicate keys, orphans, integrity counts and
checked loads of the shop and registry tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import norm
from tessera.operators.validation import assert_valid, duplicate_rows, failed_rules, with_parent_flag
from tessera.runtime import fresh_output_dir
from tessera.sources.store import read_current, write_together, write_version
from tessera.sources.tables import FILLED, SCHEMAS, read_table

ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
GRADES = ("A", "B", "C", "D", "F")


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------ row rules


def order_row_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Check orders and lines against value and range rules; store valid and
    rejected rows separately and return every row's broken rules.  With
    ``strict`` the job fails when any row is rejected."""
    checks = {
        "shop_order": ("order_id", [
            ("status_allowed", F.col("status").isin(*ORDER_STATUSES)),
            ("total_nonnegative", F.col("total_cents") >= 0),
        ]),
        "order_item": ("item_id", [
            ("quantity_positive", F.col("quantity") > 0),
            ("price_positive", F.col("unit_price") > 0),
        ]),
    }
    out_dir = out_dir or fresh_output_dir(spark, "order_row_rules")
    reports = []
    for table, (key, rules) in checks.items():
        checked = _t(spark, data_dir, table).withColumn("reasons", failed_rules(rules)).withColumn(
            "valid", F.size("reasons") == 0
        )
        write_version(checked.where("valid").drop("reasons", "valid"), f"{out_dir}/{table}/valid")
        write_version(checked.where("NOT valid").drop("valid"), f"{out_dir}/{table}/rejected")
        reports.append(checked.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "reasons", "valid"))
    report = reports[0].unionByName(reports[1])
    if strict:
        assert_valid(report)
    return report


ORDER_ROW_RULES_SQL = """
WITH o AS (SELECT 'shop_order' AS table_name, order_id AS row_id,
                  list_filter([CASE WHEN NOT coalesce(status IN ('pending','processing','shipped','delivered','cancelled'), true) THEN 'status_allowed' END,
                               CASE WHEN NOT coalesce(total_cents >= 0, true) THEN 'total_nonnegative' END], lambda x: x IS NOT NULL) AS reasons
           FROM shop_order),
i AS (SELECT 'order_item', item_id,
             list_filter([CASE WHEN NOT coalesce(quantity > 0, true) THEN 'quantity_positive' END,
                          CASE WHEN NOT coalesce(unit_price > 0, true) THEN 'price_positive' END], lambda x: x IS NOT NULL)
      FROM order_item)
SELECT table_name, row_id, reasons, len(reasons) = 0 AS valid FROM (SELECT * FROM o UNION ALL SELECT * FROM i)
"""


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values occurring more than once for single and composite keys, as
    stored and after normalizing text; NULL keys never collide."""
    checks = [
        ("shopper.email", "shopper", [F.col("email")]),
        ("shopper.email_normalized", "shopper", [norm("email")]),
        ("student.email", "student", [F.col("email")]),
        ("enrollment.student_course_semester", "enrollment", [F.col("student_id"), F.col("course_id"), F.col("semester")]),
    ]
    out = None
    for name, table, keys in checks:
        names = [f"_k{i}" for i in range(len(keys))]
        dup = duplicate_rows(_t(spark, data_dir, table), keys, names).select(
            F.lit(name).alias("check_name"),
            F.concat_ws("|", *[F.col(n).cast("string") for n in names]).alias("key_value"),
            "occurrences",
        )
        out = dup if out is None else out.unionByName(dup)
    return out


DUPLICATE_KEY_CHECK_SQL = """
SELECT 'shopper.email' AS check_name, email AS key_value, count(*) AS occurrences FROM shopper
  WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'shopper.email_normalized', lower(trim(email)), count(*) FROM shopper
  WHERE email IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'student.email', email, count(*) FROM student WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'enrollment.student_course_semester', student_id::VARCHAR || '|' || course_id::VARCHAR || '|' || semester, count(*)
  FROM enrollment WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND semester IS NOT NULL
  GROUP BY student_id, course_id, semester HAVING count(*) > 1
"""

# (child table, child key, foreign key, parent table, parent key)
REFERENCES = (
    ("shop_order", "order_id", "customer_id", "shopper", "customer_id"),
    ("order_item", "item_id", "order_id", "shop_order", "order_id"),
    ("order_item", "item_id", "product_id", "product", "product_id"),
    ("enrollment", "enrollment_id", "student_id", "student", "student_id"),
    ("enrollment", "enrollment_id", "course_id", "course", "course_id"),
    ("student", "student_id", "dept_id", "department", "dept_id"),
    ("course", "course_id", "dept_id", "department", "dept_id"),
    ("staff", "emp_id", "dept_id", "department", "dept_id"),
    ("staff", "emp_id", "manager_id", "staff", "emp_id"),
)


def orphan_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose non-NULL foreign key matches no parent row."""
    out = None
    for child, ck, fk, parent, pk in REFERENCES:
        parents = _t(spark, data_dir, parent).select(F.col(pk).alias("_pk"))
        orphans = (
            _t(spark, data_dir, child)
            .where(F.col(fk).isNotNull())
            .join(parents, F.col(fk) == F.col("_pk"), "left_anti")
            .select(F.lit(f"{child}.{fk}").alias("reference"), F.col(ck).alias("row_id"), F.col(fk).alias("missing_id"))
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


ORPHAN_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{fk}' AS reference, {ck} AS row_id, {fk} AS missing_id FROM {c} "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, ck, fk, p, pk in REFERENCES
)


# --------------------------------------------------------- integrity report

INTEGRITY_TABLES = ("department", "course", "product", "shopper", "shop_order", "order_item", "student", "enrollment", "staff")

# (table, rule, pass condition) - a NULL result passes.
VALUE_RULES = (
    ("product", "price_positive", "price_cents > 0"),
    ("product", "stock_nonnegative", "stock_qty >= 0"),
    ("order_item", "quantity_positive", "quantity > 0"),
    ("course", "credits_range", "credits BETWEEN 1 AND 6"),
    ("student", "gpa_range", "gpa BETWEEN 0 AND 4"),
)
FK_RULES = (
    ("shop_order", "customer_fk", "customer_id", "shopper", "customer_id"),
    ("order_item", "order_fk", "order_id", "shop_order", "order_id"),
    ("order_item", "product_fk", "product_id", "product", "product_id"),
    ("course", "dept_fk", "dept_id", "department", "dept_id"),
    ("student", "dept_fk", "dept_id", "department", "dept_id"),
    ("enrollment", "student_fk", "student_id", "student", "student_id"),
    ("enrollment", "course_fk", "course_id", "course", "course_id"),
    ("staff", "manager_fk", "manager_id", "staff", "emp_id"),
    ("staff", "dept_fk", "dept_id", "department", "dept_id"),
)


def _key_uses(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Every key that the rows of ``table`` hold or refer to: domain (the table whose
    key it is), key, and use, the rule that it matters to."""
    df = _t(spark, data_dir, table)

    def use(domain: str, rule: str, *columns: str) -> Column:
        id_, second, third = (*[F.col(c) for c in columns], *[F.lit(None)] * (3 - len(columns)))
        key = F.struct(id_.alias("id"), second.cast("long").alias("second"), third.cast("string").alias("third"))
        return F.struct(F.lit(domain).alias("domain"), key.alias("key"), F.lit(rule).alias("use"))

    uses = [use(table, "duplicate_key", df.columns[0])]
    uses += [use(parent, f"{child}.{rule}", fk) for child, rule, fk, parent, _ in FK_RULES if child == table]
    found = df.select(F.explode(F.array(*uses)).alias("u")).where("u.key.id is not null")
    if table == "enrollment":
        once = df.select(use("enrollment rows", "unique_enrollment", "student_id", "course_id", "semester").alias("u"))
        found = found.union(once)
    return found.select("u.*")


def nightly_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of every key, not-null, reference and range rule, zero
    counts included.

    Each table is read twice: once for the rules on single rows, and once for its
    keys.  One aggregation counts how often each key occurs in its own table and in
    every table that refers to it, which tells repeated and missing keys alike.
    """
    uses = reduce(DataFrame.union, [_key_uses(spark, data_dir, t) for t in INTEGRITY_TABLES])
    references = [(child, rule, f"{child}.{rule}") for child, rule, *_ in FK_RULES]
    own = F.col("use").isin("duplicate_key", "unique_enrollment")
    keys = uses.groupBy("domain", "key").agg(
        F.count_if(own).alias("own"), *[F.count_if(F.col("use") == name).alias(name) for *_, name in references]
    )

    def total(condition: Column, count: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(f"`{count}`"))), F.lit(0))

    repeated = F.col("own") > 1
    found = [(t, "duplicate_key", total(repeated & (F.col("domain") == t), "own")) for t in INTEGRITY_TABLES]
    found += [("enrollment", "unique_enrollment", total(repeated & (F.col("domain") == "enrollment rows"), "own"))]
    found += [(child, rule, total(F.col("own") == 0, name)) for child, rule, name in references]
    rows = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule"), n.alias("violations")) for t, r, n in found])
    parts = [keys.agg(rows.alias("r")).select(F.inline("r"))]
    for table in INTEGRITY_TABLES:
        missing = reduce(Column.__or__, [F.col(c).isNull() for c in FILLED[table]])
        rules = [("not_null", missing)] + [
            (rule, ~F.coalesce(F.expr(cond), F.lit(True))) for t, rule, cond in VALUE_RULES if t == table
        ]
        counts = _t(spark, data_dir, table).agg(*[F.count_if(c).alias(r) for r, c in rules])
        parts.append(
            counts.unpivot([], [r for r, _ in rules], "rule", "violations").select(F.lit(table).alias("table_name"), "rule", "violations")
        )
    return reduce(DataFrame.union, parts)


def _integrity_sql() -> str:
    parts = []
    for t in INTEGRITY_TABLES:
        first = SCHEMAS[t].fieldNames()[0]
        parts.append(
            f"SELECT '{t}' AS table_name, 'duplicate_key' AS rule, coalesce(sum(n), 0)::BIGINT AS violations FROM "
            f"(SELECT count(*) AS n FROM {t} WHERE {first} IS NOT NULL GROUP BY {first} HAVING count(*) > 1)"
        )
        nulls = " OR ".join(f"{c} IS NULL" for c in FILLED[t])
        parts.append(f"SELECT '{t}', 'not_null', count(*) FILTER (WHERE {nulls}) FROM {t}")
    parts.append(
        "SELECT 'enrollment', 'unique_enrollment', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM enrollment "
        "GROUP BY student_id, course_id, semester HAVING count(*) > 1)"
    )
    for t, rule, cond in VALUE_RULES:
        parts.append(f"SELECT '{t}', '{rule}', count(*) FILTER (WHERE NOT coalesce({cond}, true)) FROM {t}")
    for c, rule, fk, p, pk in FK_RULES:
        parts.append(
            f"SELECT '{c}', '{rule}', count(*) FROM {c} WHERE {fk} IS NOT NULL "
            f"AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


NIGHTLY_INTEGRITY_REPORT_SQL = _integrity_sql()


# ------------------------------------------------------------ checked loads

SHOP_CHECKS = {
    "product": ([("price_not_positive", "price_cents > 0"), ("stock_negative", "stock_qty >= 0")], []),
    "shop_order": (
        [("status_invalid", "status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')")],
        [("customer_missing", "customer_id", "shopper", "customer_id")],
    ),
    "order_item": (
        [("quantity_not_positive", "quantity > 0")],
        [("order_missing", "order_id", "shop_order", "order_id"), ("product_missing", "product_id", "product", "product_id")],
    ),
    "shopper": ([], []),
}
REGISTRY_CHECKS = {
    "department": ([], []),
    "course": ([("credits_out_of_range", "credits BETWEEN 1 AND 6")], [("dept_missing", "dept_id", "department", "dept_id")]),
    "student": ([("gpa_out_of_range", "gpa BETWEEN 0 AND 4")], [("dept_missing", "dept_id", "department", "dept_id")]),
    "enrollment": (
        [("grade_invalid", "grade IN ('A', 'B', 'C', 'D', 'F')")],
        [("student_missing", "student_id", "student", "student_id"), ("course_missing", "course_id", "course", "course_id")],
    ),
    "staff": ([], [("manager_missing", "manager_id", "staff", "emp_id"), ("dept_missing", "dept_id", "department", "dept_id")]),
}


def checked_load(spark: SparkSession, data_dir: str, checks: dict, out_dir: str) -> DataFrame:
    """Load tables with declared types, check rules and references, store
    accepted rows per table and every rejected row with its values, once per
    reason; return (table, row, reason).

    All tables are published together: readers never see some of them loaded and
    others not.
    """
    rejections, stored = None, {}
    for table, (rules, refs) in checks.items():
        df = _t(spark, data_dir, table)
        key = df.columns[0]
        flagged = df
        named = [(name, F.expr(cond)) for name, cond in rules]
        for name, fk, parent, pk in refs:
            flag = f"_miss_{name}"
            flagged = with_parent_flag(flagged, fk, _t(spark, data_dir, parent), pk, flag)
            named.append((name, ~F.col(flag)))
        flagged = flagged.withColumn("_reasons", failed_rules(named))
        stored[f"accepted/{table}"] = flagged.where(F.size("_reasons") == 0).select(*df.columns)
        rej = flagged.where(F.size("_reasons") > 0).select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.explode("_reasons").alias("reason"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_values"),
        )
        rejections = rej if rejections is None else rejections.unionByName(rej)
    write_together({**stored, "rejected": rejections}, out_dir)
    return read_current(spark, out_dir, name="rejected").drop("row_values")


def load_shop_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked load of the shop tables; returns every rejected row and reason."""
    return checked_load(spark, data_dir, SHOP_CHECKS, out_dir or fresh_output_dir(spark, "load_shop_tables"))


def load_registry_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked load of the registry tables; returns every rejected row and reason."""
    return checked_load(spark, data_dir, REGISTRY_CHECKS, out_dir or fresh_output_dir(spark, "load_registry_tables"))


def _load_sql(checks: dict) -> str:
    parts = []
    for t, (rules, refs) in checks.items():
        key = SCHEMAS[t].fieldNames()[0]
        for name, cond in rules:
            parts.append(f"SELECT '{t}' AS table_name, {key} AS row_id, '{name}' AS reason FROM {t} WHERE NOT coalesce({cond}, true)")
        for name, fk, p, pk in refs:
            parts.append(
                f"SELECT '{t}', {key}, '{name}' FROM {t} WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
            )
    return "\nUNION ALL\n".join(parts)


LOAD_SHOP_TABLES_SQL = _load_sql(SHOP_CHECKS)
LOAD_REGISTRY_TABLES_SQL = _load_sql(REGISTRY_CHECKS)
