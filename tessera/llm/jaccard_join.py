"""Exact similarity join of texts by the Jaccard similarity of their shingles.

Two sets whose similarity reaches 0.8 differ in at most a quarter as many
shingles as either holds.  The shingle domain is therefore cut into partitions
(each first-level partition in two halves), more of them than such a pair can
touch, and every half that a set fills gives one signature: a hash of all its
shingles there.  By the pigeonhole principle a similar pair agrees in one.
Sizes fall into bands that double; a set near the upper end of its band also
signs for the next, so similar sets always sign for a common band.

* Going through the partitions in order, a set needs to sign only until it has
  signed one more than a partner can differ in.
* A set with too few filled partitions (short texts, mostly) also signs its
  smallest shingles, of which such a pair always shares one.

Sets that share a signature meet in a cell named by the smallest set that has
it.  First a cell compares small histograms of the shingle hashes: two of them
never differ by more than the sets do, so most chance meetings end there.  What
is left is compared by matrix products, which count common shingles exactly,
and gives a spanning forest of the links rather than all pairs.  Both steps go
through a cell in blocks of bounded size.  Copies have the same set and are
compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shingles import mix, shingle_hashes
from tessera.runtime import cut_lineage

#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Shingles that one side of a block may hold.
BLOCK_SHINGLES = 1_000_000
#: Sets of either side that are compared at a time; a block of short texts holds many.
TILE_SETS = 2048
_SLAB = 2048


def set_key(shingles: np.ndarray) -> int:
    """A hash that two texts share if they have the same shingles."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of one set of sorted shingles; a set of less than four can
    only be similar to an equal one and has none."""
    n = len(shingles)
    if n < 4:
        return np.empty(0, np.int64)
    differ, band = n // 4, n.bit_length()
    found = []
    # A partner holds at most n / 0.8 shingles.
    for b in range(band, (n * 100 // PERCENT).bit_length() + 1):
        parts = 2 * ((29 * (1 << b) // 100 + 3) // 2)
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        sums = np.add.reduceat(mix(shingles), first)
        signed = mix(sums + mix(part[first] * np.uint64(64) + np.uint64(b)))
        found.append(signed[: differ + 1])
        if len(first) <= differ:
            found.append(mix(shingles[: n - -(-n * PERCENT // 100) + 1] + np.uint64(b)))
    return np.concatenate(found).view(np.int64)


def histogram(shingles: np.ndarray) -> bytes:
    """Counts of the shingles by their last bits, about four to a count."""
    cells = 1 << max(0, len(shingles).bit_length() - 2)
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, number of shingles, set key (null without words) and histogram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            sets = [shingle_hashes(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([histogram(s) for s in sets], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "key", "histogram"],
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text)
    return rows.mapInArrow(run, "doc_id long, n_shingles long, key long, histogram binary")


def _signed(docs: DataFrame, text: str) -> DataFrame:
    """One row per set and signature; copies within a batch sign once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {}
            for t in batch.column(0):
                s = shingle_hashes(t.as_py())
                if len(s) >= 4 and (k := set_key(s)) not in seen:
                    seen[k] = signatures(s)
            lengths = np.fromiter(map(len, seen.values()), np.int64, len(seen))
            keys = np.repeat(np.fromiter(seen, np.int64, len(seen)), lengths)
            values = np.concatenate([*seen.values(), np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(keys)], names=["signature", "key"])

    return docs.select(text).mapInArrow(run, "signature long, key long")


def _shingle_rows(docs: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["key", "shingles"])

    return docs.select("key", text).mapInArrow(run, "key long, shingles binary")


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``left`` shares with each of ``right``."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = times[code] > 1
    owner, code = owner[keep], code[keep]
    # Number the shared elements anew, then multiply membership tables in slabs.
    shared = np.cumsum(times > 1) - 1
    code = shared[code]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    out = np.zeros((len(left), len(right)), np.float32)
    cuts = np.searchsorted(code, np.arange(0, (code[-1] if len(code) else -1) + _SLAB + 1, _SLAB))
    for i in range(len(cuts) - 1):
        member = np.zeros((len(sets), _SLAB), np.float32)
        member[owner[cuts[i] : cuts[i + 1]], code[cuts[i] : cuts[i + 1]] - i * _SLAB] = 1
        out += member[: len(left)] @ member[len(left) :].T
    return out.astype(np.int64)


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the table ``linked`` connects: each row or column
    of a component with the component's first row."""
    out, free = [], linked.any(axis=1)
    column_free = np.ones(len(columns), bool)
    while free.any():
        first = int(free.argmax())
        front = np.zeros(len(rows), bool)
        front[first] = True
        free[first] = False
        while front.any():
            reached = linked[front].any(axis=0) & column_free
            column_free &= ~reached
            out += [(int(rows[first]), int(c)) for c in columns[reached] if c != rows[first]]
            front = linked[:, reached].any(axis=1) & free
            free &= ~front
            out += [(int(rows[first]), int(r)) for r in rows[front]]
    return out


def _sides(key: tuple, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    side = table.column("side").to_numpy()
    return np.flatnonzero(side == key[1].as_py()), np.flatnonzero(side == key[2].as_py())


def _may_be_similar(key: tuple, table: pa.Table) -> pa.Table:
    """The members of a block whose histogram is close enough to another's."""
    keys, size = table.column("key").to_numpy(), table.column("n").to_numpy()
    found = [np.frombuffer(h, np.uint8).astype(np.int16) for h in table.column("histogram").to_pylist()]
    width = min(map(len, found))
    # A histogram folds to half its width by adding its halves.
    counts = np.stack([h.reshape(-1, width).sum(axis=0, dtype=np.int16) for h in found])
    left, right = _sides(key, table)
    near = np.zeros(len(keys), bool)
    for i in left:
        apart = np.abs(counts[right] - counts[i]).sum(axis=1, dtype=np.int64)
        close = (apart * (100 + PERCENT) <= (size[right] + size[i]) * (100 - PERCENT)) & (keys[right] != keys[i])
        near[right[close]] = True
        near[i] |= close.any()
    return pa.table({"cell": pa.array([key[0].as_py()] * int(near.sum()), pa.int64()), "key": keys[near]})


def _linked(key: tuple, table: pa.Table) -> pa.Table:
    """A spanning forest of the links within a block."""
    keys, size = table.column("key").to_numpy(), table.column("n").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    left, right = _sides(key, table)
    links: list[tuple[int, int]] = []
    group = np.arange(len(keys))
    for i in range(0, len(left), TILE_SETS):
        # A side compared with itself needs each pair of tiles once.
        for j in range(i if np.array_equal(left, right) else 0, len(right), TILE_SETS):
            rows, columns = left[i : i + TILE_SETS], right[j : j + TILE_SETS]
            if (group[np.r_[rows, columns]] == group[rows[0]]).all():
                continue  # links found before connect them all
            common = common_counts([sets[k] for k in rows], [sets[k] for k in columns])
            union = size[rows][:, None] + size[columns][None, :] - common
            for a, b in spanning_links(100 * common >= PERCENT * union, rows, columns):
                if group[a] != group[b]:
                    group[group == group[b]] = group[a]
                    links.append((a, b))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": keys[a], "b": keys[b]})


def _in_blocks(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of every cell dealt to pairs (i, j) of its blocks."""
    members = cells.join(sets.select("key", "n"), "key")
    blocks = members.groupBy("cell").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    return (
        members.join(blocks, "cell").withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cell", "key", "n", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    )


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest
    doc_id that a chain of links reaches.

    Documents without words link with nothing.  ``doc_id`` names a document, so
    rows that repeat one are the same document.  Identity of sets and shingles
    is that of their 64-bit hashes.
    """
    sets = cut_lineage(_sets(docs, doc_id, text))
    same = Window.partitionBy("signature")
    cells = cut_lineage(
        _signed(docs, text)
        .withColumn("cell", F.min("key").over(same))
        .withColumn("last", F.max("key").over(same))
        .where("cell < last")
        .select("cell", "key")
        .distinct()
    )
    distinct = sets.where("n_shingles >= 4").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("histogram").alias("histogram")
    )
    near = cut_lineage(
        _in_blocks(cells, distinct).join(distinct.select("key", "histogram"), "key")
        .groupBy("cell", "i", "j").applyInArrow(_may_be_similar, "cell long, key long").distinct()
    )
    wanted = near.select("key").distinct().join(distinct.select("key", "doc_id"), "key")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).join(wanted, "doc_id")
    links = (
        _in_blocks(near, distinct).join(_shingle_rows(texts, text), "key")
        .groupBy("cell", "i", "j").applyInArrow(_linked, "a long, b long")
    )
    groups = connected_components(links).select(F.col("node").alias("key"), "component")
    named = (
        sets.select("doc_id", "n_shingles", "key").join(groups, "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
