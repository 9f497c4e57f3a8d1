"""Table changes on the shop and registry tables: updates, deletes, inserts
with conflict rules, upserts, guarded change feeds and their audit trail.

Each job returns the changed table (or its decisions) as a DataFrame; jobs
that keep a trail also store it as a new version under an output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import norm
from tessera.operators.changes import (
    delete_where,
    differs,
    insert_defaults,
    insert_ignore,
    insert_replace,
    update_where,
    upsert_columns,
)
from tessera.operators.replay import STUDENT_COLS, STUDENT_VALUE_COLS, replay_student_changes
from tessera.operators.sequence import ordered_scan
from tessera.runtime import cut_lineage, fresh_output_dir
from tessera.sources.store import read_current, write_together, write_version
from tessera.sources.tables import read_table

STUDENT_STATUSES = ("active", "graduated", "on_leave", "withdrawn")


# ---------------------------------------------------------------- shop


def raise_prices(
    spark: SparkSession, data_dir: str, percent: int = 10, categories: Sequence[str] = ("electronics",)
) -> DataFrame:
    """Raise active products of chosen categories by a percentage, truncating
    toward zero to whole cents."""
    p = read_table(spark, data_dir, "product").select("product_id", "price_cents", "is_active", "category")
    hit = F.coalesce(F.col("is_active"), F.lit(False)) & F.coalesce(norm("category").isin(*categories), F.lit(False))
    raised = ((F.col("price_cents") * (100 + percent)).cast("decimal(38,0)") / 100).cast("long")
    out = update_where(p.withColumn("old_price", F.col("price_cents")), hit, {"price_cents": raised})
    return out.select("product_id", "old_price", F.col("price_cents").alias("new_price"), hit.alias("updated"))


RAISE_PRICES_SQL = """
SELECT product_id, price_cents AS old_price,
       CASE WHEN coalesce(is_active, false) AND coalesce(lower(trim(category)) IN ('electronics'), false)
            THEN CAST(trunc(price_cents * 110 / 100.0) AS BIGINT) ELSE price_cents END AS new_price,
       coalesce(is_active, false) AND coalesce(lower(trim(category)) IN ('electronics'), false) AS updated
FROM product
"""


def reclassify_orders(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00", stale_days: int = 30) -> DataFrame:
    """Recompute every order's status from its age and current status; the
    first matching rule wins."""
    s = norm("status")
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {stale_days} DAYS")
    new = (
        F.when(s == "cancelled", "cancelled")
        .when(s == "delivered", "delivered")
        .when(s.isin("shipped", "returned"), s)
        .when((s.isin("pending", "processing") | s.isNull()) & (F.col("order_date") < cutoff), "stale")
        .otherwise(F.coalesce(s, F.lit("pending")))
    )
    return read_table(spark, data_dir, "shop_order").select("order_id", "status", new.alias("new_status"))


RECLASSIFY_ORDERS_SQL = """
SELECT order_id, status,
  CASE WHEN lower(trim(status)) = 'cancelled' THEN 'cancelled'
       WHEN lower(trim(status)) = 'delivered' THEN 'delivered'
       WHEN lower(trim(status)) IN ('shipped', 'returned') THEN lower(trim(status))
       WHEN (lower(trim(status)) IN ('pending', 'processing') OR status IS NULL)
            AND order_date < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAYS THEN 'stale'
       ELSE coalesce(lower(trim(status)), 'pending') END AS new_status
FROM shop_order
"""


def purge_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove cancelled orders and their lines; unknown conditions keep rows."""
    orders = read_table(spark, data_dir, "shop_order").select("order_id", "status")
    cancelled = norm("status") == "cancelled"
    kept_orders = delete_where(orders, cancelled)
    removed = orders.where(F.coalesce(cancelled, F.lit(False))).select("order_id")
    kept_lines = read_table(spark, data_dir, "order_item").select("item_id", "order_id").join(
        removed, "order_id", "left_anti"
    )
    return kept_orders.select(F.lit("shop_order").alias("table_name"), F.col("order_id").alias("row_id")).unionByName(
        kept_lines.select(F.lit("order_item").alias("table_name"), F.col("item_id").alias("row_id"))
    )


PURGE_CANCELLED_ORDERS_SQL = """
SELECT 'shop_order' AS table_name, order_id AS row_id FROM shop_order
  WHERE NOT coalesce(lower(trim(status)) = 'cancelled', false)
UNION ALL
SELECT 'order_item', item_id FROM order_item
  WHERE order_id NOT IN (SELECT order_id FROM shop_order WHERE lower(trim(status)) = 'cancelled')
"""


# ------------------------------------------------------ student changes


def _student(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "student")


def _changes(spark, data_dir, *ops: str) -> DataFrame:
    c = read_table(spark, data_dir, "student_change")
    return c.where(F.col("op").isin(*ops)) if ops else c


def _as_student_rows(changes: DataFrame) -> DataFrame:
    return changes.select(
        "student_id", "first_name", "last_name", "email", F.lit(None).cast("date").alias("birth_date"),
        "gpa", "dept_id", "status", "change_id",
    )


def insert_students_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add incoming inserts, skipping existing keys; the first in the batch wins."""
    incoming = _as_student_rows(_changes(spark, data_dir, "insert"))
    return insert_ignore(_student(spark, data_dir), incoming, "student_id", "change_id")


_STUDENT_COLUMN_LIST = "student_id, first_name, last_name, email, birth_date, gpa, dept_id, status"

INSERT_STUDENTS_IGNORE_SQL = f"""
SELECT {_STUDENT_COLUMN_LIST} FROM student
UNION ALL
SELECT student_id, first_name, last_name, email, NULL::DATE, gpa, dept_id, status FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY change_id) AS rn FROM student_change WHERE op = 'insert')
WHERE rn = 1 AND student_id NOT IN (SELECT student_id FROM student)
"""


def insert_students_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add incoming inserts, replacing whole rows; the last in the batch wins."""
    incoming = _as_student_rows(_changes(spark, data_dir, "insert"))
    return insert_replace(_student(spark, data_dir), incoming, "student_id", "change_id")


INSERT_STUDENTS_REPLACE_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY change_id DESC) AS rn
                          FROM student_change WHERE op = 'insert') WHERE rn = 1)
SELECT {_STUDENT_COLUMN_LIST} FROM student WHERE student_id NOT IN (SELECT student_id FROM l)
UNION ALL SELECT student_id, first_name, last_name, email, NULL::DATE, gpa, dept_id, status FROM l
"""


def upsert_student_columns(spark: SparkSession, data_dir: str, update_cols: Sequence[str] = ("gpa", "status")) -> DataFrame:
    """Upsert inserts and updates: existing students take only the listed
    columns from their last change; new keys are inserted."""
    incoming = _as_student_rows(_changes(spark, data_dir, "insert", "update"))
    return upsert_columns(_student(spark, data_dir), incoming, "student_id", "change_id", update_cols)


UPSERT_STUDENT_COLUMNS_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY change_id DESC) AS rn
                          FROM student_change WHERE op IN ('insert', 'update')) WHERE rn = 1)
SELECT s.student_id, s.first_name, s.last_name, s.email, s.birth_date,
       CASE WHEN l.student_id IS NOT NULL THEN l.gpa ELSE s.gpa END AS gpa, s.dept_id,
       CASE WHEN l.student_id IS NOT NULL THEN l.status ELSE s.status END AS status
FROM student s LEFT JOIN l USING (student_id)
UNION ALL
SELECT student_id, first_name, last_name, email, NULL::DATE, gpa, dept_id, status FROM l
WHERE student_id NOT IN (SELECT student_id FROM student)
"""


def _first_batch(changes: DataFrame) -> DataFrame:
    return changes.join(F.broadcast(changes.agg(F.min("batch_id").alias("batch_id"))), "batch_id", "left_semi")


def touch_student_updates(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Stamp students that an update batch really changed with the batch time."""
    ups = _changes(spark, data_dir, "update")
    ups = ups.where(F.col("batch_id") == batch_id) if batch_id is not None else _first_batch(ups)
    s = _student(spark, data_dir)
    cur = s.select("student_id", *[F.col(c).alias(f"_cur_{c}") for c in STUDENT_VALUE_COLS])
    touched = (
        ups.join(cur, "student_id")
        .where(differs([F.col(c) for c in STUDENT_VALUE_COLS], [F.col(f"_cur_{c}") for c in STUDENT_VALUE_COLS]))
        .groupBy("student_id")
        .agg(F.max("changed_at").alias("updated_at"))
    )
    return s.select("student_id").join(touched, "student_id", "left")


def _differs_sql(a: str, b: str) -> str:
    return " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in STUDENT_VALUE_COLS)


TOUCH_STUDENT_UPDATES_SQL = f"""
WITH u AS (SELECT * FROM student_change WHERE op = 'update' AND batch_id = (SELECT min(batch_id) FROM student_change WHERE op = 'update')),
t AS (SELECT u.student_id, max(u.changed_at) AS updated_at FROM u JOIN student s USING (student_id)
      WHERE {_differs_sql('u', 's')} GROUP BY u.student_id)
SELECT s.student_id, t.updated_at FROM student s LEFT JOIN t USING (student_id)
"""


def change_failures() -> F.Column:
    """True when a change fails validation (see ``accept_change_batches``)."""
    op = F.col("op")
    writes = op.isin("insert", "update")
    bad_email = F.col("email").isNull() | (norm("email") == "")
    bad_gpa = (F.col("gpa") < 0) | (F.col("gpa") > 4)
    bad_status = F.col("status").isNotNull() & ~F.col("status").isin(*STUDENT_STATUSES)
    return F.coalesce(~op.isin("insert", "update", "delete"), F.lit(True)) | (
        writes & (bad_email | F.coalesce(bad_gpa, F.lit(False)) | bad_status)
    )


def accept_change_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a change batch only when every change in it passes validation.

    Accepted changes and the failing rows of rejected batches are stored
    separately; the per-batch decision is returned.
    """
    ch = _changes(spark, data_dir).withColumn("_failed", change_failures())
    decision = ch.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if("_failed").alias("failed")
    ).withColumn("accepted", F.col("failed") == 0)
    decision = cut_lineage(decision)
    out_dir = out_dir or fresh_output_dir(spark, "accept_change_batches")
    accepted = ch.join(decision.where("accepted").select("batch_id"), "batch_id", "left_semi").drop("_failed")
    rejected = ch.where("_failed").join(decision.where("NOT accepted").select("batch_id"), "batch_id", "left_semi")
    write_together({"accepted_changes": accepted, "rejected_rows": rejected.drop("_failed")}, out_dir)
    return decision


ACCEPT_CHANGE_BATCHES_SQL = """
SELECT batch_id, count(*) AS changes,
  count(*) FILTER (WHERE op NOT IN ('insert', 'update', 'delete') OR op IS NULL OR (op IN ('insert', 'update') AND (
      email IS NULL OR trim(email) = '' OR coalesce(gpa < 0 OR gpa > 4, false)
      OR (status IS NOT NULL AND status NOT IN ('active', 'graduated', 'on_leave', 'withdrawn'))))) AS failed,
  count(*) FILTER (WHERE op NOT IN ('insert', 'update', 'delete') OR op IS NULL OR (op IN ('insert', 'update') AND (
      email IS NULL OR trim(email) = '' OR coalesce(gpa < 0 OR gpa > 4, false)
      OR (status IS NOT NULL AND status NOT IN ('active', 'graduated', 'on_leave', 'withdrawn'))))) = 0 AS accepted
FROM student_change GROUP BY batch_id
"""


def guard_duplicate_student_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject inserts whose normalized email is taken or repeated earlier in the batch."""
    ins = _changes(spark, data_dir, "insert").where(F.col("email").isNotNull()).select(
        "change_id", "student_id", norm("email").alias("email_key")
    )
    taken = _student(spark, data_dir).select(norm("email").alias("email_key")).distinct().withColumn("_taken", F.lit(True))
    first = ins.groupBy("email_key").agg(F.min("change_id").alias("_first"))
    decision = (
        F.when(F.col("_taken"), "email_exists")
        .when(F.col("change_id") > F.col("_first"), "email_repeated")
        .otherwise("accepted")
    )
    return (
        ins.join(taken, "email_key", "left")
        .join(first, "email_key")
        .select("change_id", "student_id", decision.alias("decision"))
    )


GUARD_DUPLICATE_STUDENT_INSERTS_SQL = """
WITH i AS (SELECT change_id, student_id, lower(trim(email)) AS k FROM student_change WHERE op = 'insert' AND email IS NOT NULL)
SELECT change_id, student_id,
  CASE WHEN k IN (SELECT lower(trim(email)) FROM student) THEN 'email_exists'
       WHEN change_id > (SELECT min(change_id) FROM i j WHERE j.k = i.k) THEN 'email_repeated'
       ELSE 'accepted' END AS decision
FROM i
"""


def guard_gpa_updates(spark: SparkSession, data_dir: str, max_drop: float = 1.5) -> DataFrame:
    """Reject updates that leave 0..4 or drop a GPA by more than ``max_drop``."""
    cur = _student(spark, data_dir).select("student_id", F.col("gpa").alias("old_gpa"))
    ups = _changes(spark, data_dir, "update").select("change_id", "student_id", F.col("gpa").alias("new_gpa"))
    new, old = F.col("new_gpa"), F.col("old_gpa")
    decision = (
        F.when((new < 0) | (new > 4), "out_of_range")
        .when(old - new > max_drop, "drop_too_large")
        .otherwise("accepted")
    )
    return ups.join(cur, "student_id").select("change_id", "student_id", "old_gpa", "new_gpa", decision.alias("decision"))


GUARD_GPA_UPDATES_SQL = """
SELECT c.change_id, c.student_id, s.gpa AS old_gpa, c.gpa AS new_gpa,
  CASE WHEN c.gpa < 0 OR c.gpa > 4 THEN 'out_of_range' WHEN s.gpa - c.gpa > 1.5 THEN 'drop_too_large'
       ELSE 'accepted' END AS decision
FROM student_change c JOIN student s USING (student_id) WHERE c.op = 'update'
"""


def apply_student_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole change feed in (batch, change) order with guards.

    Stores the new student table, one audit entry per accepted change and
    the rejected changes with their reason; returns the new table.
    """
    replayed = replay_student_changes(_student(spark, data_dir), _changes(spark, data_dir))
    out_dir = out_dir or fresh_output_dir(spark, "apply_student_changes")
    final = replayed.where(F.col("_kind") == "final").select(*STUDENT_COLS, "updated_at")
    write_version(final, f"{out_dir}/student")
    write_version(
        replayed.where(F.col("_kind") == "audit").select("change_id", "batch_id", "student_id", "action", "old_values", "new_values", "updated_at"),
        f"{out_dir}/audit",
    )
    write_version(
        replayed.where(F.col("_kind") == "reject").select("change_id", "batch_id", "student_id", "action", "reason"),
        f"{out_dir}/rejected",
    )
    return read_current(spark, f"{out_dir}/student")


def _value_struct(prefix: str) -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in STUDENT_VALUE_COLS])


def _snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """INSERT / UPDATE / DELETE audit records between two snapshots keyed by
    student_id; updates only when a value column changed (NULL-safe)."""
    b = before.select("student_id", *[F.col(c).alias(f"b_{c}") for c in STUDENT_VALUE_COLS], F.lit(True).alias("_b"))
    a = after.select("student_id", *[F.col(c).alias(f"a_{c}") for c in STUDENT_VALUE_COLS], F.lit(True).alias("_a"))
    j = b.join(a, "student_id", "full")
    action = (
        F.when(F.col("_b").isNull(), "INSERT")
        .when(F.col("_a").isNull(), "DELETE")
        .when(differs([F.col(f"b_{c}") for c in STUDENT_VALUE_COLS], [F.col(f"a_{c}") for c in STUDENT_VALUE_COLS]), "UPDATE")
    )
    return j.select(
        "student_id",
        action.alias("action"),
        F.when(F.col("_b").isNotNull(), _value_struct("b_")).alias("old_values"),
        F.when(F.col("_a").isNotNull(), _value_struct("a_")).alias("new_values"),
    ).where(F.col("action").isNotNull())


def student_audit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records between the student table and the table after the first
    change batch is applied with guards."""
    first = _first_batch(_changes(spark, data_dir))
    # Nobody else can differ.
    before = _student(spark, data_dir).join(first.select("student_id").distinct(), "student_id", "left_semi")
    replayed = replay_student_changes(before, first)
    after = replayed.where(F.col("_kind") == "final").select(*STUDENT_COLS)
    return _snapshot_diff(before, after)


def audit_latest_entries(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` latest audit entries (numbered by student id) with the best
    available detail: the new values, else the old ones, as JSON."""
    diff = student_audit_diff(spark, data_dir)
    scan = ordered_scan(diff, [F.col("student_id").asc()])
    return (
        scan.select(
            F.col("row_in_group").alias("log_id"), "student_id", "action",
            F.to_json(F.coalesce("new_values", "old_values"), {"ignoreNullFields": "false"}).alias("detail"),
        )
        .orderBy(F.col("log_id").desc())
        .limit(n)
    )


def _after_first_space(c: F.Column) -> F.Column:
    """Text after the first space (the caller checks there is one)."""
    return F.substring(c, F.instr(c, " ") + 1, F.length(c))


def view_write_through(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply view-shaped changes (student_id, full_name, gpa, op, change_id)
    to the base table in change order, without a per-key loop.

    For one key the existence after each change only depends on the order of
    accepted inserts (with a name) and deletes, so the final state follows
    from grouped aggregates: the key exists at the end when the last toggle is
    an insert (or, with no toggles, when it existed before).  The row then
    starts from the first insert after the last delete (or the stored row)
    and takes the gpa of the last later update and the names of the last later
    update that carries a name.
    """
    toggles = changes.where((F.col("op") == "delete") | ((F.col("op") == "insert") & F.col("full_name").isNotNull()))
    last_del = toggles.where(F.col("op") == "delete").groupBy("student_id").agg(F.max("change_id").alias("_last_del"))
    present = base.select("student_id", F.lit(True).alias("_present"))
    keyed = (
        changes.select("student_id").distinct()
        .join(present, "student_id", "left")
        .join(last_del, "student_id", "left")
    )
    ins_after = (
        toggles.where(F.col("op") == "insert")
        .join(keyed, "student_id")
        .where(F.col("_last_del").isNull() | (F.col("change_id") > F.col("_last_del")))
        .groupBy("student_id")
        .agg(F.min_by(F.struct("change_id", "full_name", "gpa"), F.col("change_id")).alias("_ins"))
    )
    state = keyed.join(ins_after, "student_id", "left").withColumn(
        # The first insert after the last delete applies unless the key was
        # present all along (no delete) - then every insert is refused.
        "_start",
        F.when(F.col("_ins").isNotNull() & (F.col("_last_del").isNotNull() | F.col("_present").isNull()), F.col("_ins")),
    ).withColumn(
        "_exists",
        F.col("_start").isNotNull() | (F.col("_last_del").isNull() & F.col("_present").isNotNull()),
    )
    ups = (
        changes.where(F.col("op") == "update")
        .join(state.where("_exists").select("student_id", "_start"), "student_id")
        .where(F.col("_start").isNull() | (F.col("change_id") > F.col("_start.change_id")))
        .groupBy("student_id")
        .agg(
            F.max_by(F.struct("gpa"), F.col("change_id")).alias("_gpa"),
            F.max_by(F.struct("full_name"), F.when(F.col("full_name").isNotNull(), F.col("change_id"))).alias("_name"),
        )
    )
    touched = (
        state.where("_exists")
        .join(ups, "student_id", "left")
        .join(base, "student_id", "left")
    )
    name_src = F.coalesce(F.col("_name.full_name"), F.col("_start.full_name"))
    split_ok = name_src.isNotNull()
    out_touched = touched.select(
        "student_id",
        F.when(split_ok, F.substring_index(name_src, " ", 1)).otherwise(F.col("first_name")).alias("first_name"),
        F.when(split_ok, F.when(F.instr(name_src, " ") > 0, _after_first_space(name_src))).otherwise(F.col("last_name")).alias("last_name"),
        F.when(F.col("_start").isNull(), F.col("email")).alias("email"),
        F.when(F.col("_gpa").isNotNull(), F.col("_gpa.gpa")).when(F.col("_start").isNotNull(), F.col("_start.gpa")).otherwise(F.col("gpa")).alias("gpa"),
        F.when(F.col("_start").isNull(), F.col("dept_id")).alias("dept_id"),
        F.when(F.col("_start").isNull(), F.col("status")).alias("status"),
    )
    untouched = base.join(changes.select("student_id").distinct(), "student_id", "left_anti").select(
        "student_id", "first_name", "last_name", "email", "gpa", "dept_id", "status"
    )
    return untouched.unionByName(out_touched)


def student_view_write_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply changes made through the (student_id, full_name, gpa) view to
    the student table, deriving the hidden name columns."""
    changes = _changes(spark, data_dir).select(
        "student_id", "op", "change_id", "gpa",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
    )
    return view_write_through(_student(spark, data_dir), changes)


ADMITTED_COLUMNS = ("student_id", "first_name", "last_name", "email", "gpa", "dept_id")


def admit_students(
    spark: SparkSession, data_dir: str, supplied: Sequence[str] = ADMITTED_COLUMNS, out_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new students with only the ``supplied`` columns; the
    others take their defaults, while a supplied NULL stays NULL.

    Stores the student table with the new rows and the rejected rows with their
    reason; returns the new rows.
    """
    students = _student(spark, data_dir)
    incoming = insert_defaults(
        _changes(spark, data_dir).where("op = 'insert'").select("change_id", *supplied), students.schema, {"gpa": 0.0, "status": "active"}
    )
    filled = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("email").isNotNull()
    first = incoming.where(filled).groupBy("student_id").agg(F.min("change_id").alias("_first"))
    known = students.select("student_id", F.lit(True).alias("_known")).distinct()
    reason = (
        F.when(~filled, "value_missing").when(F.col("_known"), "key_exists")
        .when(F.col("change_id") != F.col("_first"), "key_taken")
    )
    judged = cut_lineage(
        incoming.join(first, "student_id", "left").join(known, "student_id", "left").withColumn("reason", reason)
    )
    accepted = judged.where("reason is null").select(*students.columns)
    out_dir = out_dir or fresh_output_dir(spark, "admit_students")
    write_version(students.union(accepted), f"{out_dir}/student")
    write_version(judged.where("reason is not null").select("change_id", "student_id", "reason"), f"{out_dir}/rejected")
    return accepted


ADMIT_STUDENTS_SQL = """
WITH v AS (SELECT * FROM student_change WHERE op = 'insert' AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
             AND student_id NOT IN (SELECT student_id FROM student WHERE student_id IS NOT NULL)
           QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY change_id) = 1)
SELECT student_id, first_name, last_name, email, NULL::DATE AS birth_date, gpa, dept_id, 'active' AS status FROM v
"""


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every student and the time in which it held.

    A student's versions are few, so they are numbered in a plain window.
    """
    students, changes = _student(spark, data_dir), _changes(spark, data_dir)
    applied = replay_student_changes(students, changes).where(F.col("_kind") == "audit")
    values = [F.col(f"new_values.{c}").alias(c) for c in STUDENT_VALUE_COLS]
    steps = applied.select("student_id", "batch_id", "change_id", "action", *values).join(
        changes.select("change_id", F.col("changed_at").alias("valid_from")), "change_id"
    )
    start = students.select("student_id", *STUDENT_VALUE_COLS, F.lit("START").alias("action"))
    order = Window.partitionBy("student_id").orderBy(F.col("batch_id").asc_nulls_first(), F.col("change_id").asc_nulls_first())
    return (
        steps.unionByName(start, allowMissingColumns=True)
        .withColumn("version", F.count_if(F.col("action") != "DELETE").over(order))
        .withColumn("valid_to", F.lead("valid_from").over(order))
        .where("action <> 'DELETE'")
        .select("student_id", "version", *STUDENT_VALUE_COLS, "change_id", "valid_from", "valid_to")
    )
