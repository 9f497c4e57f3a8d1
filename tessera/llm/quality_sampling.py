"""Choose training documents that resemble a trusted set, by importance
resampling.

Two generative models, one of the target texts and one of all texts, give the
probability of every hashed word and word pair.  The importance weight of a
document is the ratio of its probabilities; adding Gumbel noise to the logarithms
and taking the largest draws documents without replacement in proportion to
their weights.

The model of all texts counts every document.  The target is a sample of at most
``TARGET_DOCUMENTS`` labelled documents, so that their ids are small enough to
send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_columns import add_columns
from tessera.llm.shingles import mix, word_hashes
from tessera.operators.sequence import ordered_scan

BUCKETS = 1 << 16
TARGET_DOCUMENTS = 20_000
KEPT_SHARE = 0.5


def gram_buckets(text: str | None) -> np.ndarray:
    """The buckets of all words and pairs of neighbouring words."""
    w = word_hashes(text)
    pairs = mix(w[:-1] + np.uint64(0x9E3779B97F4A7C15) * w[1:])
    return (np.concatenate([w, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def gram_counts(docs: DataFrame, target: str, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Occurrences per bucket in the rows where ``target`` holds, and in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            chosen, texts = (batch.column(i).to_pylist() for i in (0, 1))
            for at in range(0, len(texts), 256):
                for group in (True, False):
                    found = [gram_buckets(t) for c, t in zip(chosen[at : at + 256], texts[at : at + 256]) if bool(c) == group]
                    if found:
                        added = np.bincount(np.concatenate(found), minlength=BUCKETS)
                        counts[1] += added
                        counts[0] += added * group
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], names=["bucket", "target", "raw"]
        )

    found = docs.select(target, text).mapInArrow(run, "bucket long, target long, raw long")
    out = np.zeros((2, BUCKETS))
    for r in found.groupBy("bucket").agg(F.sum("target").alias("t"), F.sum("raw").alias("r")).collect():
        out[:, r["bucket"]] = r["t"], r["r"]
    return out[0], out[1]


def resample(docs: DataFrame, target: str, doc_id: str = "doc_id", text: str = "text", share: float = KEPT_SHARE) -> DataFrame:
    """One row per document with its log_weight, the drawn ``priority`` and
    whether it is ``selected``: the ``share`` of documents with the largest.

    ``target`` names a boolean column; null counts as false.  Texts without
    words weigh 0, like a text that both models find equally likely, and so
    does everything if no row is a target.  The noise is a hash of the id and
    ties go to the smaller id, so a repeated run selects the same documents.
    """
    wanted, raw = gram_counts(docs, target, text)
    if not wanted.any():
        wanted = raw
    ratio = np.log((wanted + 1) / (wanted.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    def compute(texts: pa.Array) -> list[pa.Array]:
        grams = (gram_buckets(t) for t in texts.to_pylist())
        return [pa.array([float(ratio[g].sum()) for g in grams], pa.float64())]

    weighted = add_columns(docs.select(F.col(doc_id).alias("doc_id"), text), [text], "log_weight double", compute)
    draw = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ranked = ordered_scan(
        weighted.select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log(draw))).alias("priority")),
        [F.col("priority").desc(), F.col("doc_id")],
    )
    return ranked.select("doc_id", "log_weight", "priority", (F.col("row_in_group") <= F.ceil(F.col("group_rows") * share)).alias("selected"))


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents weighted and drawn by likeness to good, harmless ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = (
        labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS).withColumn("good", F.lit(True))
    )
    return resample(docs.join(F.broadcast(good), "doc_id", "left"), "good")
