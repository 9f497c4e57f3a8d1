"""Pack documents into training sequences of fixed length with little padding.

A document is cut into full sequences and a rest.  The rests are a cutting-stock
problem: which mixes of lengths fill a sequence, and how often each mix is used.
Lengths count in steps of ``STEP`` tokens, so the histogram has at most 256
classes however many documents there are, and the linear program over it is
solved on the driver by column generation: the program's prices make a knapsack
problem, whose best filling is the next mix to allow.  Rounded down, the solution
places nearly all rests; the few left over are placed first-fit.

The plan says which ranks of a length class go to which sequences.  Documents
are ranked within their class by Spark and look their place up in it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import read_vocabulary, word_encoder
from tessera.operators.sequence import ordered_scan
from tessera.runtime import cut_lineage

SEQUENCE = 2048
STEP = 8
END_ID = 1
SLACK = 0.001
_END = np.array([END_ID], "<u4").tobytes()
_ROOM = SEQUENCE // STEP


def token_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """The documents' ids, closed by an end id, cut every ``SEQUENCE`` ids: doc_id,
    start, length, ids_crc32, doc_tokens and, if asked for, the ids themselves.
    A null or empty text is the end id alone."""
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids += _END
                for at in range(0, len(ids), 4 * SEQUENCE):
                    piece = ids[at : at + 4 * SEQUENCE]
                    row = (doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, np.frombuffer(piece, "<i4")) if with_ids else row)
            columns = list(zip(*rows)) or [()] * len(names)
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]]
            arrays += [pa.array(c, pa.list_(pa.int32())) for c in columns[5:]]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(run, fields)


def best_filling(sizes: np.ndarray, prices: np.ndarray, room: int) -> np.ndarray:
    """How often to take each of the falling ``sizes`` so that they fit in
    ``room`` at the greatest total price (an unbounded knapsack)."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    first = np.searchsorted(-sizes, -np.arange(room + 1)).tolist()
    for w in range(int(sizes[-1]), room + 1):
        k = first[w]
        totals = value[w - sizes[k:]] + prices[k:]
        best = int(totals.argmax())
        value[w] = value[w - 1]
        if totals[best] > value[w]:
            value[w], taken[w] = totals[best], k + best
    counts, w = np.zeros(len(sizes)), room
    while w > 0:
        if taken[w] < 0:
            w -= 1
        else:
            counts[taken[w]] += 1
            w -= sizes[taken[w]]
    return counts


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, so that all of
    ``demand`` is placed in few sequences, fractions allowed: at most ``SLACK``
    more than the least number, by the bound that the prices give."""
    basis = np.diag((room // sizes).astype(float))
    inverse, amounts = np.diag(1 / np.diag(basis)), demand / np.diag(basis)
    while True:
        prices = inverse.sum(axis=0)
        column = best_filling(sizes, prices, room)
        if prices @ column <= 1 + SLACK:
            return basis, amounts
        step = inverse @ column
        usable = step > 1e-9
        ratio = np.where(usable, amounts / np.where(usable, step, 1), np.inf)
        out = int(ratio.argmin())
        amounts = np.maximum(amounts - ratio[out] * step, 0)
        amounts[out] = ratio[out]
        basis[:, out] = column
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot


def packing_plan(histogram: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """Rows (size, first rank, end rank, first sequence, pieces per sequence).

    ``histogram`` counts the rests of each size in steps.  The plan's length
    depends on the number of sizes, not on how many rests there are.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram, reverse=True))
    demand = np.array([histogram[s] for s in sizes], float)
    patterns, amounts = fractional_patterns(sizes, demand, _ROOM)
    used = [(patterns[:, p].astype(int), int(amounts[p] + 1e-6)) for p in range(len(sizes))]
    left = demand.astype(int) - sum(c * n for c, n in used)
    while (left > 0).any():  # what rounding left over: the largest that fits, again and again
        counts, room = np.zeros(len(sizes), int), _ROOM
        for k in range(len(sizes)):
            counts[k] = max(0, min(left[k], room // sizes[k]))
            room -= counts[k] * sizes[k]
        times = int(min(left[k] // counts[k] for k in np.flatnonzero(counts)))
        used.append((counts, times))
        left = left - counts * times
    plan, sequence, ranks = [], 0, np.zeros(len(sizes), int)
    for counts, times in used:
        for k in np.flatnonzero(counts * times):
            plan.append((int(sizes[k]), int(ranks[k]), int(ranks[k] + counts[k] * times), sequence, int(counts[k])))
            ranks[k] += counts[k] * times
        sequence += times
    return plan


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` (doc_id, start, length and any more) with sequence_id and
    offset, the place within the sequence.

    A length has to be between 1 and ``SEQUENCE``.  Pieces of one sequence lie
    side by side without gaps.  Equal pieces are told apart by their order only.
    """
    spark = pieces.sparkSession
    sized = cut_lineage(pieces.withColumn("_size", F.ceil(F.col("length") / STEP).cast("int")))
    placed = cut_lineage(
        ordered_scan(sized, [F.col("doc_id"), F.col("start")], ["_size"])
        .withColumn("_rank", F.col("row_in_group") - 1).drop("row_in_group", "group_rows")
    )
    plan = packing_plan({r["_size"]: r["count"] for r in placed.groupBy("_size").count().collect()})
    table = spark.createDataFrame(plan, "_size int, _from long, _to long, _first long, _each long")
    found = placed.join(F.broadcast(table), "_size").where("_rank >= _from and _rank < _to")
    sequence = F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))
    before = Window.partitionBy("sequence_id").orderBy(F.col("_size").desc(), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return (
        found.withColumn("sequence_id", sequence)
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .drop("_size", "_rank", "_from", "_to", "_first", "_each")
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary(path)))
