"""Ordering rows by several columns at once, so that files can be skipped by any of
them.

Sorting by two columns in turn helps filters on the first one only.  Here each
column is cut into 255 ranges that hold about as many rows, and the binary digits of
a row's range numbers are interleaved (a Z-order curve).  Neighbours on the curve are
close in every column, so each file covers a small part of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

BITS = 8
CURVE = "_curve"


def _number(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        c = F.unix_micros(c.cast("timestamp"))
    elif not isinstance(kind, NumericType):
        raise TypeError(f"{name} is neither a number nor a time")
    return F.coalesce(c.cast("double"), F.lit(float("nan")))


def with_curve_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``_curve``, the place of each row on the curve through ``columns``
    (numbers, dates or times).  NULLs share the last range of a column."""
    numbers, ranges = [f"_number_{c}" for c in columns], [f"_range_{c}" for c in columns]
    ready = df.withColumns({n: _number(df, c) for n, c in zip(numbers, columns)})
    cut = QuantileDiscretizer(
        numBuckets=2**BITS - 1, inputCols=numbers, outputCols=ranges, relativeError=0.001, handleInvalid="keep"
    )
    digits = [
        F.shiftleft(F.shiftright(F.col(r).cast("long"), bit).bitwiseAND(F.lit(1)), bit * len(columns) + k)
        for bit in range(BITS) for k, r in enumerate(ranges)
    ]
    placed = cut.fit(ready).transform(ready)
    return placed.withColumn(CURVE, reduce(Column.bitwiseOR, digits)).drop(*numbers, *ranges)


def along_curve(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """``df`` in ``files`` partitions along the curve, each sorted along it.  Rows at
    the same place are divided by their values, so a frequent value fills many."""
    order = [CURVE, *columns]
    return with_curve_position(df, columns).repartitionByRange(files, *order).sortWithinPartitions(*order).drop(CURVE)
