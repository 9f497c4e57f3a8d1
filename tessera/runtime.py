"""Session-level helpers: where jobs may write intermediate and output data."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and the default output locations of jobs live under
    it, so every executor can read what another one wrote.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tessera-output/{job}/{uuid.uuid4().hex}"


def kept_output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder where every run of ``job`` over ``data_dir`` stores its table,
    so that a rerun replaces it."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tessera-tables/{job}/{source}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared folder.

    Used where a plan must be evaluated exactly once (for example after a
    sampled range partitioning) or where an iterative job would otherwise grow
    its lineage without bound.  Survives the loss of executors, unlike a
    local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    For loops that join their own results: a checkpoint keeps the planner's guess
    of its size, which every such join squares, while files have a known size.
    """
    path = fresh_output_dir(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
