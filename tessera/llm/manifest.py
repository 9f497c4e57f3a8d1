"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf.  Within a group (a source, say) the leaves are ordered, and
every three consecutive nodes are hashed into one until a single node is left, the
group's subroot.  The subroots are combined likewise into the root.

The tree is stored in blocks, subtrees of eight levels that are aligned to
multiples of 3 ** 7 leaves.  The roots of one tier of blocks are the leaves of the
next, so a tier is one Spark job and a billion rows take three.  Within a block the
digests lie in van Emde Boas order: the upper half of the levels first, then each
subtree below it, every one of them laid out by the same rule.  A path from leaf to
root then touches few memory pages, whatever their size, and an address follows
from level and index by arithmetic, without pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.arrow_columns import add_columns
from tessera.operators.sequence import ordered_scan
from tessera.runtime import cut_lineage, fresh_output_dir

ARITY = 3
LEVELS = 8
BLOCK = ARITY ** (LEVELS - 1)
_DIGEST = 32


def _size(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: int) -> int:
    """Where node ``index`` of level ``depth`` (0 is the root) lies in a stored
    tree of ``levels`` levels."""
    at = 0
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
        else:
            levels, depth = levels - upper, depth - upper
            subtree, index = divmod(index, ARITY**depth)
            at += _size(upper) + subtree * _size(levels)
    return at


def combine(digests: Sequence[bytes]) -> bytes:
    """The digest of a run of nodes: SHA-256 of their digests as hexadecimal text."""
    return hashlib.sha256("".join([d.hex() for d in digests]).encode()).digest()


def levels_for(leaves: int) -> int:
    """Levels of the smallest tree that holds so many leaves."""
    levels = 1
    while ARITY ** (levels - 1) < leaves:
        levels += 1
    return levels


def build(leaves: Sequence[bytes], levels: int) -> bytes:
    """The stored tree over ``leaves``; places of nodes that it lacks are zero."""
    store = bytearray(_size(levels) * _DIGEST)

    def fill(nodes: Sequence[bytes], levels: int, at: int) -> bytes:
        """Store the subtree over ``nodes`` from place ``at`` on; return its root."""
        if levels == 1:
            store[at * _DIGEST : (at + 1) * _DIGEST] = nodes[0]
            return nodes[0]
        if levels == 2:
            root = combine(nodes)
            store[at * _DIGEST : (at + 1 + len(nodes)) * _DIGEST] = root + b"".join(nodes)
            return root
        upper = levels // 2
        lower, width = levels - upper, ARITY ** (levels - upper - 1)
        first = at + _size(upper)
        roots = [fill(nodes[k : k + width], lower, first + k // width * _size(lower)) for k in range(0, len(nodes), width)]
        runs = [combine(roots[k : k + ARITY]) for k in range(0, len(roots), ARITY)]
        return fill(runs, upper, at)

    fill(leaves, levels, 0)
    return bytes(store)


def paths(store: bytes, levels: int, leaves: int, above: tuple[str, bytes]) -> list[tuple[str, bytes]]:
    """For each leaf, its siblings up to the root as hexadecimal text, and for each
    level a byte that tells the size of its run and its place in it.

    ``above`` is the same for the root of this tree within a larger one.
    """
    found = [above]
    for depth in range(1, levels):
        width = -(-leaves // ARITY ** (levels - 1 - depth))
        below = []
        for k in range(0, width, ARITY):
            siblings, steps = found[k // ARITY]
            places = [address(levels, depth, j) * _DIGEST for j in range(k, min(k + ARITY, width))]
            run = [store[p : p + _DIGEST].hex() for p in places]
            for j in range(len(run)):
                others = "".join(run[:j] + run[j + 1 :])
                below.append((others + siblings, bytes([ARITY * len(run) + j]) + steps))
        found = below
    return found


def fold(leaf: bytes, siblings: str, steps: bytes) -> bytes:
    """The root that follows from a leaf and its path."""
    at, node = 0, leaf.hex()
    for step in steps:
        size, place = divmod(step, ARITY)
        own = at + 64 * place
        end = at + 64 * (size - 1)
        node = hashlib.sha256((siblings[at:own] + node + siblings[own:end]).encode()).hexdigest()
        at = end
    return bytes.fromhex(node)


def row_digest(*columns: Column) -> Column:
    """SHA-256 (binary) of a row's values: ``-`` for null, else their length in
    bytes, a colon and the value as text."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def placed_leaves(rows: DataFrame, group: str, order: Sequence[str], digest: str) -> DataFrame:
    """``rows`` with key (their group, as text that sorts null first), place within
    the group and leaves, its size.  Rows equal in ``order`` follow their digest."""
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    return _placed(rows.withColumn("key", key), [*order, digest], ["key"])


def _placed(rows: DataFrame, order: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    scan = ordered_scan(rows, [F.col(c).asc_nulls_first() for c in order], groups)
    return scan.withColumn("place", F.col("row_in_group") - 1).withColumnRenamed("group_rows", "leaves").drop("row_in_group")


def _write_tree(nodes: DataFrame, out: str) -> None:
    """Store the blocks over ``nodes`` (key, place, leaves, digest), then those over
    their roots, until every key has one root."""

    def block(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        n = group["leaves"][0].as_py()
        levels = levels_for(n) if n <= BLOCK else LEVELS
        store = build(group["digest"].to_pylist(), levels)
        row = {
            "key": group["key"][0].as_py(), "block": group["block"][0].as_py(), "blocks": -(-n // BLOCK),
            "leaves": len(group), "levels": levels, "store": store, "digest": store[:_DIGEST],
        }
        return pa.Table.from_pylist([row])

    schema = "key string, block long, blocks long, leaves long, levels long, store binary, digest binary"
    tier = 0
    while True:
        numbered = nodes.select("key", "place", "leaves", "digest", F.floor(F.col("place") / BLOCK).alias("block"))
        numbered.groupBy("key", "block").applyInArrow(block, schema).write.parquet(f"{out}/{tier}")
        higher = nodes.sparkSession.read.schema(schema).parquet(f"{out}/{tier}").where("blocks > 1")
        if higher.isEmpty():
            return
        nodes = higher.select("key", F.col("block").alias("place"), F.col("blocks").alias("leaves"), "digest")
        tier += 1


def _read_tree(spark: SparkSession, out: str) -> list[DataFrame]:
    """The tiers of blocks, lowest first."""
    tiers = [spark.read.parquet(f"{out}/0")]
    while not tiers[-1].where("blocks > 1").isEmpty():
        tiers.append(spark.read.parquet(f"{out}/{len(tiers)}"))
    return tiers


def _group_roots(tiers: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [t.where("blocks = 1").select("key", "digest") for t in tiers])


def write_manifest(leaves: DataFrame, digest: str, out: str) -> None:
    """Store the trees of all groups of ``placed_leaves`` and the tree over them."""
    _write_tree(leaves.select("key", "place", "leaves", F.col(digest).alias("digest")), f"{out}/groups")
    subroots = _placed(_group_roots(_read_tree(leaves.sparkSession, f"{out}/groups")), ["key"])
    subroots.write.parquet(f"{out}/subroots")
    subroots = leaves.sparkSession.read.parquet(f"{out}/subroots")
    _write_tree(subroots.withColumn("key", F.lit("")), f"{out}/top")


def _with_paths(nodes: DataFrame, tiers: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """``nodes`` (key, place and more) with siblings and steps, their paths to the
    top.  ``roots`` holds the path of every key's root.

    The paths of the block roots come first, from the tiers above.
    """
    tier, *higher = tiers
    tops = tier.where("blocks = 1").join(roots, "key")
    if higher:
        inner = tier.where("blocks > 1").withColumn("place", F.col("block")).drop("digest")
        tops = tops.unionByName(_with_paths(inner, higher, roots).drop("place"), allowMissingColumns=True)
    tops = tops.select("key", F.col("block").alias("_block"), F.col("leaves").alias("_n"), "levels", "store", "siblings", "steps")
    schema = StructType(list(nodes.schema) + list(StructType.fromDDL("siblings string, steps binary")))

    def found(group: pa.Table, top: pa.Table) -> pa.Table:
        group = group.drop_columns("_block")
        (block,) = top.to_pylist()
        known = paths(block["store"], block["levels"], block["_n"], (block["siblings"], block["steps"]))
        own = [known[p % BLOCK] for p in group["place"].to_pylist()]
        group = group.append_column("siblings", pa.array([s for s, _ in own], pa.string()))
        return group.append_column("steps", pa.array([s for _, s in own], pa.binary()))

    numbered = nodes.withColumn("_block", F.floor(F.col("place") / BLOCK))
    return numbered.groupBy("key", "_block").cogroup(tops.groupBy("key", "_block")).applyInArrow(found, schema)


def with_proofs(leaves: DataFrame, manifest: str) -> DataFrame:
    """``placed_leaves`` with subroot and root (binary) and their proof: siblings,
    the digests beside their path as hexadecimal text from leaf to root, and steps."""
    spark = leaves.sparkSession
    top = _read_tree(spark, f"{manifest}/top")
    subroots = spark.read.parquet(f"{manifest}/subroots").withColumnRenamed("key", "_key").withColumn("key", F.lit(""))
    start = spark.range(1).select(F.lit("").alias("key"), F.lit("").alias("siblings"), F.lit(b"").alias("steps"))
    roots = cut_lineage(
        _with_paths(subroots.select("key", "place", "_key", "digest"), top, start)
        .join(_group_roots(top).select("key", F.col("digest").alias("root")), "key")
        .select(F.col("_key").alias("key"), F.col("digest").alias("subroot"), "root", "siblings", "steps")
    )
    proven = _with_paths(leaves, _read_tree(spark, f"{manifest}/groups"), roots.select("key", "siblings", "steps"))
    return proven.join(roots.select("key", "subroot", "root"), "key")


def with_folded_root(proven: DataFrame, digest: str) -> DataFrame:
    """``proven`` with folded_root: what the proof makes of the digest in column ``digest``."""

    def folded(*columns: pa.Array) -> list[pa.Array]:
        return [pa.array(map(fold, *[c.to_pylist() for c in columns]), pa.binary())]

    return add_columns(proven, [digest, "siblings", "steps"], "folded_root binary", folded)


def document_proofs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the manifest of all documents by source, and check every document
    against it after a transfer that strips line breaks from half of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest(*head, F.col("text"))
    stripped = row_digest(*head, F.translate("text", "\n", ""))
    chosen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(chosen, stripped).otherwise(leaf).alias("received"))
    leaves = cut_lineage(placed_leaves(rows, "source", ["doc_id"], "leaf"))
    out_dir = out_dir or fresh_output_dir(spark, "document_proofs")
    write_manifest(leaves, "leaf", out_dir)
    text = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "folded_root")}
    return (
        with_folded_root(with_proofs(leaves, out_dir), "received")
        .withColumn("verified", F.col("folded_root") == F.col("root"))
        .withColumns({**text, "proof_sha256": F.sha2("siblings", 256)})
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    )
