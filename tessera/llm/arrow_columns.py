"""Add columns computed from Arrow batches, keeping every other column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def add_columns(df: DataFrame, inputs: list[str], added: str, compute: Callable[..., list[pa.Array]]) -> DataFrame:
    """``df`` with the columns of the DDL schema ``added``.

    ``compute`` gets the ``inputs`` columns of a batch and returns the new
    arrays in order.  A column of ``df`` that has the name of an added one is
    replaced.
    """
    new = StructType.fromDDL(added)
    keep = [c for c in df.columns if c not in new.names]
    schema = StructType([df.schema[c] for c in keep] + list(new))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = compute(*[b.column(c) for c in inputs])
            yield pa.RecordBatch.from_arrays([b.column(c) for c in keep] + made, names=names)

    return df.mapInArrow(run, schema)
