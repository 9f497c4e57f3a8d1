"""Export tables with their schema and restore them with that schema.

A copy is written as Parquet, JSON lines or CSV under ``<location>/data``
with its schema as JSON text under ``<location>/schema``; reading it back
applies the stored schema, so types survive even text formats.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("parquet", "json", "csv")
# Text formats keep timestamps to the microsecond.
_TEXT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_table(df: DataFrame, location: str, fmt: str = "parquet") -> None:
    """Write ``df`` and its schema under ``location`` (through Spark, so the
    location may be any shared file system)."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    spark = df.sparkSession
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt != "parquet":
        writer = writer.options(**_TEXT_OPTIONS)
    if fmt == "csv":
        writer = (
            writer.option("header", "true")
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    writer.save(f"{location}/data")
    meta = json.dumps({"format": fmt, "schema": json.loads(df.schema.json())})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").text(f"{location}/schema")


def _meta(spark: SparkSession, location: str) -> dict:
    return json.loads(spark.read.text(f"{location}/schema").first()["value"])


def stored_schema(spark: SparkSession, location: str) -> StructType:
    return StructType.fromJson(_meta(spark, location)["schema"])


def restore_table(spark: SparkSession, location: str) -> DataFrame:
    """Read an exported table back with the schema stored beside it."""
    meta = _meta(spark, location)
    reader = spark.read.schema(StructType.fromJson(meta["schema"])).format(meta["format"])
    if meta["format"] != "parquet":
        reader = reader.options(**_TEXT_OPTIONS)
    if meta["format"] == "csv":
        reader = reader.option("header", "true").option("emptyValue", "")
    return reader.load(f"{location}/data")
