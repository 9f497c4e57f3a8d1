"""Mix documents of many sources so that each source gets a target share of words.

The words of a source, its documents in random order, are cut into blocks of about
``BLOCK_WORDS``.  A source's target says how many of its blocks the mix takes; every
block is taken once before any is taken again.  These quotas are divided among the
output shards by a binary tree: at each node, the blocks of all sources are split as
if dealt at random into two halves of fixed size, a multivariate hypergeometric draw.
So all shards are equally large, quotas are met exactly, and the shards differ from
each other by no more than chance.  Each shard then takes the next blocks of every
source's permuted blocks, and shuffles them by itself.

Documents find their shards by walking down the tree, so no row needs any other one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.sequence import ordered_scan
from tessera.runtime import cut_lineage

BLOCK_WORDS = 1024
#: Blocks grow beyond this number, which the draws need.
MOST_BLOCKS = 300_000_000
#: Sources whose quotas one task splits.
BUNDLE = 1000
REPEATS = 3
SHARDS = 64
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with number, the sources' order from 0 on, and
    target.

    Sources weigh ``weights`` in turn by name, null last.  They share the sum of all
    sizes by weight, but none gets more than ``repeats`` times its size; what it
    can't take goes to the others.  So a target is that limit or a common level
    times the weight, and the level is the highest that any set of full sources
    leaves to the rest, taken in the order in which they fill up.
    """
    cycle = F.array(*[F.lit(w) for w in weights])
    named = (
        ordered_scan(sizes, [F.col("source").asc_nulls_last()])
        .withColumn("number", F.col("row_in_group") - 1)
        .withColumn("weight", F.element_at(cycle, (F.col("number") % len(weights) + 1).cast("int")).cast("long"))
        .select("source", "source_size", "number", "weight", (F.col("source_size") * repeats).alias("most"))
    )
    filling = ordered_scan(
        named.withColumn("full_at", F.col("most") / F.col("weight")), [F.col("full_at"), F.col("number")],
        sum_cols=["most", "weight"],
    )
    total = named.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    left = F.col("words") - (F.col("cum_most") - F.col("most"))
    level = filling.crossJoin(total).agg(F.max(left / (F.col("weights") - F.col("cum_weight") + F.col("weight"))).alias("level"))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return named.crossJoin(F.broadcast(level)).select("source", "source_size", "number", target.alias("target"))


def half_sizes(blocks: int, shards: int) -> np.ndarray:
    """How many of ``blocks`` go to the left at each node of a tree over ``shards``
    (a power of two) equal leaves: node 1 is the top, 2n and 2n + 1 lie below n."""
    sizes = np.zeros(2 * shards, np.int64)
    sizes[1] = blocks
    for node in range(1, shards):
        sizes[2 * node] = (sizes[node] + 1) // 2
        sizes[2 * node + 1] = sizes[node] // 2
    return np.append(0, sizes[2::2])


def split_quotas(quotas: np.ndarray, left: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each node (row), how many blocks of each quota go to the left, where
    ``left`` says how many do in all."""
    taken = np.zeros((len(left), len(quotas)), np.int64)

    def split(node: int, have: np.ndarray) -> None:
        if node < len(left):
            taken[node] = rng.multivariate_hypergeometric(have, left[node], method="marginals")
            split(2 * node, taken[node])
            split(2 * node + 1, have - taken[node])

    split(1, quotas)
    return taken


def block_quotas(targets: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """``source_targets`` with what a document needs to find its place in the mix.

    blocks: how many the source has; length: their words (the last may be shorter);
    quota: how many the mix takes, repeats counted; last: words taken of the last one; left: the source's blocks that go to the left
    at each node; strides and shifts: how its blocks are permuted in each repeat.

    Quotas are split first among bundles of sources, then within each bundle by a
    task of its own.
    """
    targets = cut_lineage(targets)
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    size = max(BLOCK_WORDS, math.ceil(REPEATS * words / MOST_BLOCKS))
    goal = F.round("target").cast("long")
    sized = (
        targets.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / size)).cast("long"))
        .withColumn("length", F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.col("blocks"))).cast("long"))
        .withColumn("quota", F.ceil(goal / F.col("length")).cast("long"))
        .withColumn("last", goal - (F.col("quota") - 1) * F.col("length"))
        .withColumn("bundle", F.floor(F.col("number") / BUNDLE))
    )
    bundles = sorted((r["bundle"], r["n"]) for r in sized.groupBy("bundle").agg(F.sum("quota").alias("n")).collect())
    totals = np.array([n for _, n in bundles], np.int64)
    halves = split_quotas(totals, half_sizes(int(totals.sum()), shards), np.random.default_rng(seed))
    shares = targets.sparkSession.createDataFrame(
        [(b, halves[:, k].tolist()) for k, (b, _) in enumerate(bundles)], "bundle long, half array<long>"
    )

    def drawn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        rng = np.random.default_rng([seed, int(rows["bundle"].iloc[0])])
        left = split_quotas(rows["quota"].to_numpy(), np.asarray(rows["half"].iloc[0]), rng)

        def stride(n: int) -> int:
            return next(s for s in iter(lambda: int(rng.integers(1, n + 1)), None) if math.gcd(s, n) == 1)

        return rows.drop(columns=["bundle", "half"]).assign(
            left=list(left.T),
            strides=[[stride(n) for _ in range(REPEATS)] for n in rows["blocks"]],
            shifts=[rng.integers(0, n, REPEATS) for n in rows["blocks"]],
        )

    added = StructType.fromDDL("left array<long>, strides array<long>, shifts array<long>")
    schema = StructType(list(sized.drop("bundle").schema) + list(added))
    return cut_lineage(sized.join(shares, "bundle").groupBy("bundle").applyInPandas(drawn, schema))


def _taken_pieces(shards: int) -> Column:
    """The parts of a document that the mix takes, from its _begin and _end in the
    words of its source and the columns of ``block_quotas``."""
    begin, end, length, quota = F.col("_begin"), F.col("_end"), F.col("length"), F.col("quota")

    def piece(block: Column, repeat: int) -> Column:
        rank = (block * F.col("strides")[repeat] + F.col("shifts")[repeat]) % F.col("blocks") + F.col("blocks") * repeat
        start = F.greatest(begin, block * length)
        stop = F.least(end, block * length + F.when(rank == quota - 1, F.col("last")).otherwise(length))
        return F.struct(rank.alias("rank"), (start - begin).alias("start"), (stop - start).alias("words"))

    def down(at: Column, _: Column) -> Column:
        here = F.col("left")[at["node"].cast("int")]
        right = at["rank"] >= here
        return F.struct(
            (2 * at["node"] + right.cast("long")).alias("node"),
            (at["rank"] - F.when(right, here).otherwise(0)).alias("rank"),
        )

    def shard(p: Column) -> Column:
        top = F.struct(F.lit(1).cast("long").alias("node"), p["rank"].alias("rank"))
        levels = F.sequence(F.lit(1), F.lit(shards.bit_length() - 1))
        return F.aggregate(levels, top, down, lambda at: at["node"] - shards)

    blocks = F.sequence(F.floor(begin / length), F.floor((end - 1) / length))
    found = F.flatten(F.transform(blocks, lambda b: F.array(*[piece(b, r) for r in range(REPEATS)])))
    kept = F.filter(found, lambda p: (p["rank"] < quota) & (p["words"] > 0))
    placed = F.transform(kept, lambda p: F.struct(shard(p).alias("shard"), p["rank"], p["start"], p["words"]))
    return F.when(end > begin, placed).otherwise(F.array())


def mix(docs: DataFrame, order: Sequence[str], shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """``docs`` (source, size in words and any more) with source_size, target and
    pieces, the parts that the mix takes: shard, rank (of their block among those
    taken of the source), start and words.

    ``shards`` is a power of two.  A source's documents are put in an order drawn
    from ``seed`` and the columns ``order``, which should tell rows apart; rows that
    they don't are interchangeable.  A null source is a source; a null or zero size
    gives no pieces.  Columns of ``docs`` with the names of new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "pieces").withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    drawn = docs.withColumn("_draw", F.xxhash64(F.lit(seed), *order))
    placed = cut_lineage(ordered_scan(drawn, [F.col("_draw"), *[F.col(c) for c in order]], ["source"], sum_cols=["size"]))
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = block_quotas(source_targets(sizes), shards, seed).withColumnRenamed("source", "_source").drop("number")
    return (
        placed.withColumns({"_end": F.col("cum_size"), "_begin": F.col("cum_size") - F.col("size")})
        .join(quotas, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("pieces", _taken_pieces(shards))
        .select(*docs.columns, "source_size", "target", "pieces")
    )


def mixed_texts(mixed: DataFrame, text: str = "text", seed: int = 1) -> DataFrame:
    """The shards' texts: shard, source, rank and the words taken of ``text``, each
    shard in consecutive partitions and in an order of its own."""
    words = F.regexp_extract_all(text, F.lit(f"{_WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
    pieces = mixed.withColumn("_words", words).select("source", "_words", F.explode("pieces").alias("_p"))
    part = F.array_join(F.slice("_words", (F.col("_p.start") + 1).cast("int"), F.col("_p.words").cast("int")), "")
    texts = pieces.select("_p.shard", "source", "_p.rank", part.alias(text))
    shuffled = [F.col("shard"), F.xxhash64(F.lit(seed), "source", "rank"), F.col("source"), F.col("rank")]
    return texts.repartitionByRange(*shuffled).sortWithinPartitions(*shuffled)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and for which shards."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(_WORD)).alias("size"))
    return mix(sized, ["doc_id", "size"]).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"]).alias("taken"),
        F.array_sort(F.array_distinct("pieces.shard")).alias("shards"),
    )
