"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two units (a run of letters, or any other character) drawn from
its id, and written with marks as prefix, suffix, middle (``psm``) or suffix,
prefix, middle (``spm``).  Some texts stay ``plain``: a share of all, empty ones
and those that hold a mark themselves, so every output can be turned back.

Texts go through Arrow's own functions a few megabytes at a time: they are split
into lists of units, the units are numbered within their text, dealt to the three
parts by number, and joined again.  No Python code runs per text or unit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_columns import add_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that are cut up at a time; a longer text is taken alone.
PORTION = 2 << 20
#: A unit of UTF-8 text as bytes, and a byte that no UTF-8 text holds.
_UNIT, _BETWEEN = rb"([A-Za-z]+|[\x00-\x7f]|[\xc0-\xff][\x80-\xbf]*)", b"\xff"


def _pieces(units: pa.ListArray, counts: list[np.ndarray]) -> list[pa.Array]:
    """The texts of the first ``counts[0]`` units of each list, of the next
    ``counts[1]``, and so on."""
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(units.offsets.cast(pa.int64()), parents))
    made, start = [], np.zeros(len(units), np.int64)
    for count in counts:
        inside = pc.and_(
            pc.greater_equal(ordinal, pc.take(pa.array(start), parents)),
            pc.less(ordinal, pc.take(pa.array(start + count), parents)),
        )
        offsets = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
        made.append(pc.binary_join(pa.ListArray.from_arrays(offsets, flat.filter(inside)), b""))
        start = start + count
    return made


def _rearranged(text: pa.Array, form: pa.Array, one: pa.Array, other: pa.Array) -> list[pa.Array]:
    text = text.cast(pa.binary())
    # Every unit is followed by the separator, so each list ends in an empty one.
    marked = pc.replace_substring_regex(text, pattern=_UNIT, replacement=rb"\1" + _BETWEEN)
    units = pc.split_pattern(marked, pattern=_BETWEEN)
    n = pc.list_value_length(units).to_numpy().astype(np.int64) - 1
    cuts = np.sort([one.to_numpy() % (n + 1), other.to_numpy() % (n + 1)], axis=0)
    prefix, middle, suffix = _pieces(units, [cuts[0], cuts[1] - cuts[0], n + 1 - cuts[1]])

    def joined(*parts: pa.Array | str) -> pa.Array:
        return pc.binary_join_element_wise(*[p.encode() if isinstance(p, str) else p for p in parts], b"")

    plain = pc.equal(form, "plain")
    output = pc.case_when(
        pc.make_struct(plain, pc.equal(form, "psm")),
        text,
        joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle),
        joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
    )
    chars = [pc.utf8_length(p.cast(pa.string())).cast(pa.int64()) for p in (prefix, middle)]
    none = pa.scalar(None, pa.int64())
    return [pa.array(n), *[pc.if_else(plain, none, c) for c in chars], output.cast(pa.string())]


def _in_portions(*columns: pa.Array) -> list[pa.Array]:
    ends = np.cumsum(pc.binary_length(columns[0]).to_numpy().astype(np.int64)) // PORTION
    bounds = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(ends)]
    made = [_rearranged(*[c.slice(a, b - a) for c in columns]) for a, b in zip(bounds, bounds[1:])]
    return [pa.concat_arrays(parts) for parts in zip(*made)]


def fill_in_middle(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: str = "1", changed: int = 90, suffix_first: int = 20
) -> DataFrame:
    """``docs`` with n (units), form, prefix_chars, middle_chars and output.

    ``changed`` percent of the texts are rearranged, ``suffix_first`` percent of
    these as ``spm``.  The draws depend on ``seed`` and the id alone, so rows that
    share an id are cut by the same draws; a null id draws like an empty one.  A
    null text counts as empty.  Columns of ``docs`` with the names of new ones are
    replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    fixed = (whole == "") | whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (
        F.when(fixed | (draw[2] % 100 >= changed), "plain")
        .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    )
    drawn = docs.withColumns({"_text": whole, "form": form, "_one": draw[0], "_other": draw[1]})
    added = "n long, prefix_chars long, middle_chars long, output string"
    return add_columns(drawn, ["_text", "form", "_one", "_other"], added, _in_portions).drop("_text", "_one", "_other")


def restored(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    part = F.split(output, "<[PSM]>", 4)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the
    text rebuilt from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
