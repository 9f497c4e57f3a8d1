"""Give not-modified captures of a web archive the response they stand for.

A crawler that is told "304 Not Modified" stores a revisit record without a
body.  It is resolved by an as-of join: the latest earlier full response of the
same canonical URL, accepted only if the validators agree, with the headers
that a 304 may renew merged into the stored ones.

The as-of join numbers the full responses of every URL in the order of time; a
revisit carries the number of the last one before it, so both sides meet in an
equality join, and a URL with very many captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sequence import ordered_scan
from tessera.runtime import cut_lineage

#: Headers of one connection or of the stored body, which a 304 doesn't renew.
NOT_RENEWED = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
)

#: What tells records apart.
_IDENTITY = ("record_id", "canonical", "captured_at")


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, user, ``www.``, default port, fragment and
    closing slash; the host in lower case and the query's fields in order."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    fields = F.array_join(F.array_sort(F.array_remove(F.split(query, "&"), "")), "&")
    return F.concat(host, path, F.when(fields != "", F.concat(F.lit("?"), fields)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Header entries with names in lower case; of equal names the first stays."""
    entries = F.transform(
        F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>")),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    )
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def _validated(new: Column, stored: Column) -> Column:
    """Whether a 304 speaks of the stored response: by entity tag (weak tags
    compare as strong ones), else by date; without either it is believed."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], r"^\s*W/|\s+$", "")

    return (
        F.when(new["etag"].isNotNull() & stored["etag"].isNotNull(), tag(new) == tag(stored))
        .when(new["last-modified"].isNotNull() & stored["last-modified"].isNotNull(), new["last-modified"] == stored["last-modified"])
        .otherwise(True)
    )


def merge_headers(stored: Column, new: Column) -> Column:
    """``stored`` renewed by the permitted headers of ``new``."""
    renewed = F.map_filter(new, lambda k, _: ~k.isin(*NOT_RENEWED))
    kept = F.map_filter(stored, lambda k, _: ~F.map_contains_key(renewed, k))
    return F.map_concat(kept, renewed)


def _delivered_once(records: DataFrame) -> DataFrame:
    """One row with headers and payload for every record, however often it came."""
    content = F.struct("headers", "payload")
    rank = F.struct(F.coalesce("payload", F.lit("")), F.to_json("headers"))
    return records.groupBy(*_IDENTITY).agg(F.max_by(content, rank).alias("content")).select(*_IDENTITY, "content.*")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records``.

    ``records`` has record_id, url, captured_at, kind (``response`` or
    ``revisit``), headers (map of strings) and payload; other kinds and columns
    are passed over.  Added are response_id, headers and payload of the
    response and ``state``: ``resolved``; ``changed`` if the validators differ
    and ``unknown`` if no full response came before, both with the revisit's own
    headers and no payload.  A response of the same instant is not earlier; of
    several at one instant the largest record_id counts.  Records without id, URL
    or time resolve nothing.  Records of one kind that share all three were
    delivered repeatedly and count once; should they differ, the one with the
    largest payload, then headers, in order of their text.
    """
    r = records.where(F.col("kind").isin("response", "revisit")).withColumns(
        {"headers": _lower_names(F.col("headers")), "canonical": canonical_url(F.col("url"))}
    )
    full = (F.col("kind") == "response").cast("long")
    usable = F.col("canonical").isNotNull() & F.col("captured_at").isNotNull()
    order = r.where(usable).select(*_IDENTITY, full.alias("full")).distinct()
    placed = cut_lineage(
        ordered_scan(order, [F.col("captured_at"), F.col("full"), F.col("record_id")], ["canonical"], sum_cols=["full"])
        .select(*_IDENTITY, "full", F.col("cum_full").alias("response_no"))
    )
    response = [F.col("record_id").alias("response_id"), F.col("captured_at").alias("response_at")]
    earlier = placed.where("full = 1").select("canonical", "response_no", *response)
    found = placed.where("full = 0").join(earlier, ["canonical", "response_no"]).drop("full", "response_no")
    stored = _delivered_once(r.where("kind = 'response'")).select(
        *response, "canonical", F.col("headers").alias("stored"), F.col("payload").alias("body")
    )
    joined = (
        _delivered_once(r.where("kind = 'revisit'").withColumn("payload", F.lit(None).cast("string"))).drop("payload")
        .join(found, list(_IDENTITY), "left").join(stored, ["response_id", "canonical", "response_at"], "left")
    )
    valid = F.col("response_id").isNotNull() & _validated(F.col("headers"), F.col("stored"))
    return joined.select(
        "record_id", F.col("canonical").alias("canonical_url"), "captured_at", "response_id",
        F.when(valid, "resolved").when(F.col("response_id").isNotNull(), "changed").otherwise("unknown").alias("state"),
        F.when(valid, merge_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(valid, F.col("body")).alias("payload"),
    )
