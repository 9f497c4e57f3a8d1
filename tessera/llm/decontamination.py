"""Find benchmark items inside documents.

1. A document is looked at closely only where it holds a five-word shingle of
   an item, since a passage that is similar to the item shares most of them.
   Each such shingle says where the item would begin: an item-sized window.
2. Every window and item gets a 64-bit SimHash of its shingles.  The
   fingerprints are cut into one block more than the bits they may differ in,
   so any two within that radius agree in a block and meet in a plain join.
3. Pairs within the radius are confirmed by the exact similarity of their
   shingles, each weighted by how often it occurs.

At a similarity of 0.8 fingerprints differ in about 10 of 64 bits; the radius
of 20 leaves out some 3 in 10,000 of the pairs just at that limit and practically
none that are closer.  Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import SHINGLE_WORDS
from tessera.runtime import cut_lineage

MIN_SIMILARITY = 0.8
RADIUS = 20
#: Item shingles looked up in one pass over the documents; a benchmark with
#: more takes more passes.
SHINGLES_PER_PASS = 20_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, also where ``use``
    refers to it for every element of a list."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingle(words: Column, first: Column) -> Column:
    return F.xxhash64(F.slice(words, first, F.lit(SHINGLE_WORDS)))


def _places(words: Column) -> Column:
    """Where a shingle begins, counted from 1."""
    last = F.size(words) - SHINGLE_WORDS + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _shingles(words: Column) -> Column:
    """The hashes of all shingles in order, repeats kept."""
    return _once(words, lambda w: F.transform(_places(w), lambda i: _shingle(w, i)))


def _simhash(shingles: Column) -> Column:
    """Bit b is set if more shingles have it set than not."""

    def with_bit(found: Column) -> Callable[[Column, Column], Column]:
        def step(acc: Column, b: Column) -> Column:
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), b)
            votes = F.aggregate(found, F.lit(0), lambda n, h: n + F.when(h.bitwiseAND(mask) != 0, 1).otherwise(-1))
            return F.when(votes > 0, acc.bitwiseOR(mask)).otherwise(acc)

        return step

    return _once(shingles, lambda s: F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit(s)))


def _blocks(fingerprint: Column) -> Column:
    """One key per block of the fingerprint, holding the block's place."""
    bits = 64 // (RADIUS + 1)
    parts = [
        F.shiftrightunsigned(fingerprint, i * bits).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(i << bits)
        for i in range(RADIUS + 1)
    ]
    return F.explode(F.array(*parts))


def _similarity(a: Column, b: Column) -> Column:
    """Shared occurrences of shingles by occurrences on either side."""
    once = F.array_intersect(a, b)

    def times(s: Column, h: Column) -> Column:
        return F.size(F.filter(s, lambda x: x == h))

    # Only where a side repeats shingles do occurrences need counting.
    plain = (F.size(F.array_distinct(a)) == F.size(a)) | (F.size(F.array_distinct(b)) == F.size(b))
    shared = F.when(plain, F.size(once)).otherwise(
        F.aggregate(once, F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def leaked_items(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, first_word
    (counted from 0), n_words and similarity of the closest window.

    Null and empty texts hold nothing, and items of less than five words are
    not searched for, as they would turn up everywhere.
    """
    known = cut_lineage(
        items.select(F.col(item_id).alias("item_id"), _shingles(_words(F.col(item_text))).alias("item_shingles"))
        .where(F.size("item_shingles") > 0)
        .withColumn("n_words", F.size("item_shingles") + SHINGLE_WORDS - 1)
        .withColumn("item_print", _simhash(F.col("item_shingles")))
    )
    places = known.select("n_words", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    passes = -(-places.select("shingle").distinct().count() // SHINGLES_PER_PASS)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    windows = texts.select("doc_id", F.lit(0).alias("first_word"), F.lit(0).alias("n_words"), _shingles(_words(F.col("text"))).alias("shingles")).limit(0)
    for k in range(passes):
        mine = places.where(F.pmod("shingle", F.lit(passes)) == k)
        looked_up = [r["shingle"] for r in mine.select("shingle").distinct().collect()]

        def seeds(w: Column) -> Column:
            return F.filter(_places(w), lambda i: _shingle(w, i).isin(looked_up))

        hits = cut_lineage(
            texts.where(F.size(_once(_words(F.col("text")), seeds)) > 0)
            .select("doc_id", F.inline(F.array(_once(_words(F.col("text")), lambda w: F.struct(w.alias("w"), seeds(w).alias("seeds"))))))
        )
        starts = (
            hits.select("doc_id", "w", F.explode("seeds").alias("at"))
            .select("doc_id", F.size("w").alias("size"), "at", _shingle(F.col("w"), F.col("at")).alias("shingle"))
        )
        # A window that would stick out of the text is moved to its edge.
        first = F.greatest(F.lit(0), F.least(F.col("at") - 1 - F.col("offset"), F.col("size") - F.col("n_words")))
        framed = starts.join(mine, "shingle").select("doc_id", first.alias("first_word"), "n_words").distinct()
        windows = windows.union(framed.join(hits.select("doc_id", "w"), "doc_id").select(
            "doc_id", "first_word", "n_words",
            _shingles(F.slice("w", F.col("first_word") + 1, F.col("n_words"))).alias("shingles"),
        ))
    prints = cut_lineage(windows.distinct().withColumn("print", _simhash(F.col("shingles"))))
    near = (
        prints.select("doc_id", "first_word", "n_words", "print", _blocks(F.col("print")).alias("block"))
        .join(known.select("item_id", "n_words", "item_print", _blocks(F.col("item_print")).alias("block")), ["n_words", "block"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("doc_id", "first_word", "n_words", "item_id").distinct()
    )
    return (
        near.join(prints.select("doc_id", "first_word", "n_words", "shingles"), ["doc_id", "first_word", "n_words"])
        .join(known.select("item_id", "item_shingles"), "item_id")
        .withColumn("similarity", _similarity(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, and where."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
