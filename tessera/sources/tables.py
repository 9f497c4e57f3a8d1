"""Declared schemas of the shop, registry, event and ledger tables.

Tables arrive as Parquet files named ``<table>.parquet`` in one folder.  They
are read with their declared schema so that every job sees the same types,
and so that Spark reads only the columns and row groups a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B = StringType(), LongType(), DoubleType(), BooleanType()
TS, DT = TimestampNTZType(), DateType()

SCHEMAS: dict[str, StructType] = {
    "department": _schema(("dept_id", L), ("dept_name", S), ("building", S), ("budget", D)),
    "course": _schema(("course_id", L), ("course_name", S), ("credits", L), ("dept_id", L)),
    "product": _schema(
        ("product_id", L), ("product_name", S), ("category", S), ("price_cents", L),
        ("stock_qty", L), ("is_active", B), ("created_at", TS), ("specs", S), ("tags", S),
    ),
    "shopper": _schema(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("phone", S), ("city", S), ("created_at", TS),
    ),
    "shop_order": _schema(
        ("order_id", L), ("customer_id", L), ("order_date", TS), ("status", S), ("total_cents", L),
    ),
    "order_item": _schema(
        ("item_id", L), ("order_id", L), ("product_id", L), ("quantity", L), ("unit_price", L),
    ),
    "order_status_history": _schema(("history_id", L), ("order_id", L), ("status", S), ("changed_at", TS)),
    "app_event": _schema(("event_id", L), ("event_type", S), ("ts", TS), ("data", S)),
    "student": _schema(
        ("student_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("birth_date", DT), ("gpa", D), ("dept_id", L), ("status", S),
    ),
    "enrollment": _schema(
        ("enrollment_id", L), ("student_id", L), ("course_id", L), ("semester", S), ("grade", S),
    ),
    "course_mark": _schema(("enrollment_id", L), ("midterm", D), ("final_exam", D), ("project", D)),
    "student_change": _schema(
        ("change_id", L), ("batch_id", L), ("op", S), ("student_id", L), ("first_name", S),
        ("last_name", S), ("email", S), ("gpa", D), ("dept_id", L), ("status", S),
        ("changed_at", TS),
    ),
    "staff": _schema(
        ("emp_id", L), ("name", S), ("title", S), ("manager_id", L), ("salary", D), ("dept_id", L),
    ),
    "transfer": _schema(
        ("transfer_id", L), ("batch_id", L), ("from_account_id", L), ("to_account_id", L),
        ("amount_cents", L), ("requested_at", TS),
    ),
}

# Columns each table promises never to hold NULL.
FILLED: dict[str, tuple[str, ...]] = {
    "department": ("dept_id", "dept_name"),
    "course": ("course_id", "course_name"),
    "product": ("price_cents", "product_id", "product_name"),
    "shopper": ("customer_id", "email", "first_name", "last_name"),
    "shop_order": ("customer_id", "order_date", "order_id"),
    "order_item": ("item_id", "order_id", "product_id", "quantity", "unit_price"),
    "order_status_history": ("changed_at", "history_id", "order_id"),
    "app_event": ("data", "event_id", "event_type", "ts"),
    "student": ("email", "first_name", "last_name", "student_id"),
    "enrollment": ("course_id", "enrollment_id", "semester", "student_id"),
    "course_mark": ("enrollment_id",),
    "student_change": ("batch_id", "change_id", "changed_at", "op", "student_id"),
    "staff": ("emp_id", "name"),
    "transfer": ("amount_cents", "batch_id", "requested_at", "to_account_id", "transfer_id"),
}

SHOP_TABLES = ("product", "shopper", "shop_order", "order_item")
REGISTRY_TABLES = ("department", "course", "student", "enrollment", "staff")
#: What counts and backups cover.
ALL_TABLES = (
    "department", "course", "product", "shopper", "shop_order", "order_item", "app_event", "student", "enrollment",
    "student_change", "staff", "transfer",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def arriving_files(data_dir: str, name: str) -> str:
    """Where a stream finds a table: files named ``<name>*.parquet`` and the files
    in folders of such a name."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no full scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
