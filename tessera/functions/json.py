"""Typed access to JSON documents stored as text.

Documents are parsed once into Spark's VARIANT, which keeps every key, value
type and JSON null.  Each getter names its target type (a JSON value of any
other type gives NULL), so mixed and dirty documents never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import col_of

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: str | Column) -> Column:
    """VARIANT of a JSON text, NULL when it does not parse.

    An object may repeat a key; its last value counts.  Spark has a setting for that,
    which this turns on for the session.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(col_of(text))


def variant_type(v: Column) -> Column:
    """Upper-case type name of a VARIANT value, e.g. BIGINT, DECIMAL(4,1),
    STRING, BOOLEAN, VOID (JSON null), OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the parsed document is a JSON object, False otherwise."""
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The VARIANT under a top-level key; NULL when the key is absent."""
    return F.try_variant_get(v, f"$['{key}']", "variant")


def json_kind(x: Column) -> Column:
    """JSON value type of a VARIANT: integer, decimal, string, boolean, null,
    object or array (NULL for an absent value)."""
    t = variant_type(x)
    return (
        F.when(x.isNull(), F.lit(None))
        # Integers past 64 bits are kept as decimals without places, as is 2.0.
        .when(t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "decimal")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def get_int(v: Column, key: str) -> Column:
    """A JSON integer as long; NULL for any other type."""
    x = field(v, key)
    return F.when(json_kind(x) == "integer", F.try_variant_get(x, "$", "bigint"))


def get_str(v: Column, key: str) -> Column:
    """A JSON string; NULL for any other type, including JSON null."""
    x = field(v, key)
    return F.when(variant_type(x) == "STRING", F.try_variant_get(x, "$", "string"))


def get_bool(v: Column, key: str) -> Column:
    x = field(v, key)
    return F.when(variant_type(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def get_number(v: Column, key: str, sql_type: str = "double") -> Column:
    """A JSON number (integer or decimal) cast to ``sql_type``."""
    x = field(v, key)
    return F.when(json_kind(x).isin("integer", "decimal"), F.try_variant_get(x, "$", sql_type))


def get_id(v: Column, key: str) -> Column:
    """An identifier given as a JSON integer or as a string of digits."""
    x = field(v, key)
    s = F.try_variant_get(x, "$", "string")
    return (
        F.when(json_kind(x) == "integer", F.try_variant_get(x, "$", "bigint"))
        .when((variant_type(x) == "STRING") & s.rlike(r"\A[0-9]+\z"), s.try_cast("bigint"))
    )
