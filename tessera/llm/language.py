"""Language identification by compression.

A text is short to encode after a sample of its own language.  For every
language a zstandard dictionary is filled with raw training text; a new text is
compressed once with each dictionary, in blocks so that the dictionary keeps
its weight in long texts, and the language with the smallest total wins.  When
the runner-up is almost as small, the text is rejected.

Only the dictionaries are bounded samples of the labelled rows
(``SNIPPETS_PER_LANGUAGE`` snippets of ``SNIPPET_CHARS`` characters); every
text is classified as a whole.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrow_columns import add_columns

SNIPPETS_PER_LANGUAGE = 400
SNIPPET_CHARS = 500
RANKED_PARTS = 16
DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 8_192
SHORT_BYTES = 256
MIN_MARGIN = 0.002

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_WORD = re.compile(rb"[^ ]+")


def _letters(text: str) -> bytes:
    """Lower-case letters with single blanks between them."""
    words = _NOT_LETTERS.sub(" ", text.lower())
    if not words.replace(" ", "").isalpha():  # the pattern keeps numerals like '½' and 'Ⅷ'
        words = " ".join("".join([c if c.isalpha() else " " for c in words]).split())
    return words.strip().encode("utf-8", "replace")


def train_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """One raw-content dictionary per language of ``labelled``.

    Snippets start at a place that a hash of the text picks, and come from the
    texts with the smallest hashes, so the sample depends on neither order nor
    partitioning.  Rows without text or language are passed over; a language
    whose texts have no letters gets no dictionary.
    """
    t, order = F.col(text), F.xxhash64(F.col(text))
    start = F.pmod(order, F.greatest(F.length(t) - SNIPPET_CHARS, F.lit(0)) + 1).cast("int") + 1
    # A language may have most of the rows, so parts of it are ranked first.
    part, whole = Window.partitionBy("lang", F.pmod("h", F.lit(RANKED_PARTS))), Window.partitionBy("lang")
    rows = (
        labelled.where(F.col(lang).isNotNull() & t.rlike(r"\p{L}"))
        .select(F.col(lang).alias("lang"), F.substring(t, start, F.lit(SNIPPET_CHARS)).alias("snippet"), order.alias("h"))
        .distinct()
        .withColumn("n", F.row_number().over(part.orderBy("h", "snippet")))
        .where(F.col("n") <= SNIPPETS_PER_LANGUAGE)
        .withColumn("n", F.row_number().over(whole.orderBy("h", "snippet")))
        .where(F.col("n") <= SNIPPETS_PER_LANGUAGE)
        .orderBy("lang", "n")
        .collect()
    )
    found: dict[str, list[bytes]] = {}
    for r in rows:
        if snippet := _letters(r["snippet"]):
            found.setdefault(r["lang"], []).append(snippet)
    return {k: b" ".join(v)[:DICTIONARY_BYTES] for k, v in found.items()}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    how = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=16, search_log=3, min_match=4, strategy=zstandard.STRATEGY_LAZY,
        write_content_size=False, write_dict_id=False,
    )
    out = []
    for lang, content in dictionaries:
        d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(compression_params=how)
        out.append((lang, zstandard.ZstdCompressor(dict_data=d, compression_params=how)))
    return out


def _classify(text: str | None, compressors) -> tuple[str, float, bool]:
    body = _letters(text) if text else b""
    if not body or not compressors:
        return UNDETERMINED, 0.0, False
    if len(body) < SHORT_BYTES:
        # Whole bytes are too coarse to tell a few words apart; the sizes of the
        # text from each word on add up to a finer measure.  The blanks keep the
        # encoder from storing it as it is, which it does if little is gained.
        blocks = [body[m.start() :] + b" " * SHORT_BYTES for m in _WORD.finditer(body)]
    else:
        blocks = [body[i : i + BLOCK_BYTES] for i in range(0, len(body), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors)
    score = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], score, score >= MIN_MARGIN


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with lang_pred, score and accepted, their names led by ``prefix``.
    Columns of ``docs`` with these names are replaced.

    ``score`` is the share by which the smallest encoding undercuts the next;
    below ``MIN_MARGIN`` the text is not accepted, though ``lang_pred`` still
    names the best guess (the first by name on a tie).  A null text or one
    without letters is ``und``, score 0, not accepted.
    """
    frozen = tuple(sorted(dictionaries.items()))

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = [_classify(t.as_py(), _compressors(frozen)) for t in texts]
        lang, score, accepted = zip(*rows) if rows else ((), (), ())
        return [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())]

    added = f"`{prefix}lang_pred` string, `{prefix}score` double, `{prefix}accepted` boolean"
    return add_columns(docs, [text], added, compute)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    Documents whose id hashes to 0 modulo 5 are held out of the training, so
    their labels measure the accuracy.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_dictionaries(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
