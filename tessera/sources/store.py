"""Stored tables that a rerun replaces as a whole, without deleting anything.

Each run writes a complete new version folder and then appends one commit
record.  Readers take the version of the latest commit, so a rerun replaces
the table for every reader, a failed run (no commit) is never seen, and no
job ever removes files it did not create.  Old versions can be expired by a
separate retention job.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_COMMIT = "version string, committed_us long, paths array<string>"


def spread_for_partitioned_write(df: DataFrame, partition_col: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Shuffle rows for a write partitioned by ``partition_col``.

    Each partition value gets ``ceil(rows / rows_per_file)`` salt buckets, so a
    hot value (one busy day) is written by many tasks while a small one stays
    in one file; the salt is a hash of the whole row, so a retried task gets
    the same rows.  The per-value sizes are one row per partition value (a
    calendar's worth for dates) and are broadcast.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(partition_col).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("long").alias("_buckets")
    )
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_buckets"))
    sizes = sizes.withColumnRenamed(partition_col, "_value")
    sized = df.join(F.broadcast(sizes), F.col(partition_col).eqNullSafe(F.col("_value")))
    return sized.repartition(n, F.col(partition_col), salt).drop("_buckets", "_value")


def _new_version(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def _commit(spark: SparkSession, table_dir: str, paths: Sequence[str]) -> None:
    """Make ``paths`` (the folders or files of one version) what readers see."""
    now = int(time.time() * 1_000_000)
    commit = spark.createDataFrame([(uuid.uuid4().hex, now, list(paths))], _COMMIT)
    commit.coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/{_COMMITS}")


def write_version(
    df: DataFrame,
    table_dir: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> str:
    """Write ``df`` as the new current version of the table at ``table_dir``."""
    path = _new_version(table_dir)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _commit(df.sparkSession, table_dir, [path])
    return path


def write_together(tables: Mapping[str, DataFrame], root: str) -> str:
    """Write several tables as one new version of the set at ``root``.

    A single commit record publishes them, so readers of any table see all of the
    run or, if it stops between two tables, all of the one before.
    """
    path = _new_version(root)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    _commit(df.sparkSession, root, [path])
    return path


def current_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders or files of the latest committed version (one tiny commit log read)."""
    latest = (
        spark.read.schema(_COMMIT).parquet(f"{table_dir.rstrip('/')}/{_COMMITS}")
        .orderBy(F.col("committed_us").desc(), F.col("version").desc())
        .first()
    )
    if latest is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return latest["paths"]


def read_current(spark: SparkSession, table_dir: str, schema=None, name: str | None = None) -> DataFrame:
    """The current version of a table, or of table ``name`` of a set."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*[f"{p}/{name}" if name else p for p in current_paths(spark, table_dir)])


def merge_small_files(spark: SparkSession, table_dir: str, target_bytes: int = 128 << 20) -> int:
    """Merge the small files of a stored table into files of about ``target_bytes``;
    return how many were merged.

    Small is under a quarter of the target, so merged files don't count as small
    again even if they compress better.  All other files stay as they are: the new
    version lists them beside the merged ones.  Spark's own packing of files into
    scan tasks forms the bins, so no row is shuffled.  Sizes come from the file
    listing.  Tables written with ``partition_by`` are not supported.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(current_paths(spark, table_dir))
    files = [(r["path"], r["length"]) for r in listed.select("path", "length").collect()]
    small = [(p, n) for p, n in files if n < target_bytes / 4]
    if len(small) <= math.ceil(sum(n for _, n in small) / target_bytes):
        return 0
    packing = spark.newSession()
    packing.conf.set("spark.sql.files.maxPartitionBytes", str(target_bytes))
    packing.conf.set("spark.sql.files.openCostInBytes", "0")
    packing.conf.set("spark.sql.files.minPartitionNum", "1")
    path = _new_version(table_dir)
    schema = read_current(spark, table_dir).schema
    packing.read.schema(schema).parquet(*[p for p, _ in small]).write.mode("errorifexists").parquet(path)
    merged = {p for p, _ in small}
    _commit(spark, table_dir, [*[p for p, _ in files if p not in merged], path])
    return len(small)
