"""Rearranged texts against the rule stated in plain Python.  The texts are made up."""

import hashlib
import random
import re

import pyspark.sql.functions as F

from tessera.llm import fill_in_middle as fim


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_by_the_rule_and_rebuilt(spark, monkeypatch):
    monkeypatch.setattr(fim, "PORTION", 500)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcXYZ  \n\t<>PSM09é­漢😀\x00", k=rng.randint(0, 60))) for _ in range(400)]
    odd = [None, "", "a", "é", "<", "<S", "<P", "<P>", "one <M> two", "\n", "word " * 5000, "ÿ\xff̀"]
    rows = [(i, t, "own") for i, t in enumerate(texts + odd * 12)] + [(None, "no id here", "own"), (3, texts[3], "own")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("form"), F.col("output"))).collect()
    key = lambda row: repr(row)
    assert sorted(((r.doc_id, r.text, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=key) == sorted(
        ((i, t, *expected(i, t)) for i, t, _ in rows), key=key
    )
    assert all(r.back == (r.text or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
