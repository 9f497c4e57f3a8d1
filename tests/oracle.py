"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<table>.parquet`` file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_text=False):
    if v is None:
        return None
    if json_text and isinstance(v, str):
        try:
            return _norm(json.loads(v))
        except ValueError:
            return ("text", v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, json_cols=()):
    cols = df.columns
    return cols, [tuple(_norm(r[c], c in json_cols) for c in cols) for r in df.collect()]


def duck_rows(con, sql, json_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v, c in json_cols) for c, v in zip(cols, r)) for r in rel.fetchall()]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, json_cols=()):
    """Rows of ``df`` equal the rows of ``sql`` as multisets (floats to 1e-6)."""
    scols, srows = spark_rows(df, json_cols)
    dcols, drows = duck_rows(con, sql, json_cols)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    bad = [(a, b) for a, b in zip(srows, drows) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
