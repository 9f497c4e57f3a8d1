"""Personal data in texts: patterns propose spans, checksums confirm them and
nearby words raise their score.

Everything is a built-in column function.  Spark returns the matches of a
pattern but not their places; splitting the text by the same pattern gives the
gaps between them, and one fold over gaps and matches adds up the places.

The patterns are written so that a long run of pattern characters is read once:
they begin only where a run begins (or where the last match ended) and never
give characters back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL = r"[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Countries by the length of their account numbers (IBAN), without blanks.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in _IBAN_COUNTRIES.items())

#: In the order in which spans that begin together are listed.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Of the length that the country fixes, so that words behind it stay out.
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
}

#: Words that make a kind likelier when they stand near a span.
CONTEXT = {
    "email": "e-?mail|contact|write|address",
    "ip": "ip|host|server|address|login",
    "card": "card|visa|credit|debit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|bank|account|transfer",
}
CONTEXT_CHARS = 40
#: Score of a confirmed span, and what a context word adds.
CONFIRMED, NEAR_WORD = 0.6, 0.3

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
_FOLDED = 128


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(match: Column) -> Column:
    """The remainder of an account number by 97, letters read as 10 to 35."""
    s = F.replace(match, F.lit(" "))
    chars = F.split(F.concat(F.substring(s, 5, 64), F.substring(s, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(c == "", rest).otherwise(
            F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
        )

    return F.aggregate(chars, F.lit(0), step)


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return _mod97(match) == 1
    return F.lit(True)


def _places(kind: str, text: Column, matches: Column) -> Column:
    """The confirmed matches of one kind as spans in code points."""
    gaps = F.split(text, PATTERNS[kind], -1)
    rank = list(PATTERNS).index(kind)
    near = rf"(?i)\b(?:{CONTEXT[kind]})\b"

    def span(gaps: Column, i: Column, start: Column, match: Column) -> Column:
        around = F.concat(
            F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS), F.lit(" "), F.substring(gaps[i + 1], 1, CONTEXT_CHARS)
        )
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"),
            F.lit(kind).alias("kind"),
            (F.lit(CONFIRMED) + F.when(around.rlike(near), NEAR_WORD).otherwise(0.0)).alias("score"),
        )

    def state(at: Column, spans: Column) -> Column:
        return F.struct(at.cast("int").alias("at"), spans.cast(_SPANS).alias("spans"))

    # Spans are gathered in short lists, since adding to a list copies it.
    def one(gm: Column):
        def step(acc: Column, i: Column) -> Column:
            start, match = acc["at"] + F.length(gm["gaps"][i]), gm["matches"][i]
            return state(
                start + F.length(match),
                F.when(_confirmed(kind, match), F.array_append(acc["spans"], span(gm["gaps"], i, start, match))).otherwise(acc["spans"]),
            )

        return step

    def many(gm: Column):
        def step(acc: Column, first: Column) -> Column:
            last = F.least(first + _FOLDED, F.size(gm["matches"])) - 1
            part = F.aggregate(F.sequence(first, last), state(acc["at"], F.array()), one(gm))
            return F.transform(F.array(part), lambda p: F.struct(
                p["at"].alias("at"), F.array_append(acc["parts"], p["spans"]).alias("parts")))[0]

        return step

    both = F.array(F.struct(gaps.alias("gaps"), matches.alias("matches")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("parts"))
    return F.transform(
        both, lambda gm: F.flatten(F.aggregate(F.sequence(F.lit(0), F.size(gm["matches"]) - 1, F.lit(_FOLDED)), start, many(gm))["parts"])
    )[0]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``pii_spans``: kind, start, end (exclusive) and score.

    Spans are in order of start, then kind; places count code points.  Matches
    of one kind never overlap, spans of different kinds may.  A null or empty
    text has no spans.  A ``pii_spans`` column in ``docs`` is replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    must_have = {"email": "@", "phone": "+", "ip": "."}
    # Only texts that can have a match are searched.
    found = docs.withColumns({
        f"_pii_{k}": F.when(F.contains(t, F.lit(must_have.get(k, ""))), F.regexp_extract_all(t, F.lit(p), F.lit(0)))
        for k, p in PATTERNS.items()
    })
    spans = [
        F.when(F.size(F.col(f"_pii_{k}")) > 0, _places(k, t, F.col(f"_pii_{k}"))).otherwise(F.array().cast(_SPANS))
        for k in PATTERNS
    ]
    return found.withColumn("pii_spans", F.array_sort(F.concat(*spans))).drop(*[f"_pii_{k}" for k in PATTERNS])


def redact(docs: DataFrame, text: str = "text", spans: str = "pii_spans") -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in brackets.

    Spans that overlap an earlier one are covered by its replacement.
    """
    t = F.col(text)

    def step(acc: Column, s: Column) -> Column:
        new = s["start"] >= acc["at"]
        gap = F.substring(t, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(new, F.concat(acc["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(acc["out"]).alias("out"),
        )

    done = F.aggregate(F.col(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda acc: F.concat(acc["out"], F.substring(t, acc["at"] + 1, F.length(t))))
    return docs.withColumn(text, F.when(F.size(spans) > 0, done).otherwise(t))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in every document, with a digest of the spans of
    the four common kinds and the list of all spans as kind:start:end."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kinds = ("email", "ip", "card", "phone")
    spans = F.col("pii_spans")

    def shown(spans: Column) -> Column:
        text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(text, ",")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    return find_personal_data(docs).select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(shown(of(*kinds)), 256).alias("base_sha256"),
        shown(spans).alias("spans"),
    )
