"""The mix against targets shared out step by step, and its pieces one by one.
The documents are made up."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import mixing


def shared_out(sizes, weights=(1, 2, 3)):
    """Targets by source: deal what is left by weight until nobody overflows."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        parts = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / parts for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s] and s not in full}
        if not over:
            return target
        full |= over


def test_split_quotas_keep_every_sum():
    rng = np.random.default_rng(2)
    quotas = np.array([0, 1, 5, 400, 94])
    left = mixing.half_sizes(500, 8)
    taken = mixing.split_quotas(quotas, left, rng)
    have = {1: quotas}
    for node in range(1, 8):
        assert taken[node].sum() == left[node] and (taken[node] <= have[node]).all()
        have[2 * node], have[2 * node + 1] = taken[node], have[node] - taken[node]
    assert [have[n].sum() for n in range(8, 16)] == [63, 62, 63, 62, 63, 62, 63, 62]


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(6), []
    for source, n, longest in [("a", 300, 90), ("b", 40, 30), ("C", 5, 9), ("é", 60, 70), (None, 9, 40), ("z", 200, 60), ("none", 3, 0)]:
        rows += [(len(rows) + i, source, rng.randint(0, longest)) for i in range(n)]
    rows += [(9000, "a", 5000), (9001, "b", None)] + [(None, "a", 7)] * 3 + [(9002, "z", 11)] * 4
    return [(i, s, n, None if n is None else " \n".join(f"w{i}.{k}" for k in range(n)), "own") for i, s, n in rows]


def test_sources_come_near_their_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "BUNDLE", 3)
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, text string, target string")
    mixed = mixing.mix(docs, ["doc_id", "size"], shards=8).cache()
    got = mixed.collect()
    assert sorted(((r.doc_id, r.source, r.size) for r in got), key=repr) == sorted(((i, s, n or 0) for i, s, n, *_ in rows), key=repr)
    sizes, taken, blocks = Counter(), Counter(), defaultdict(set)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += sum(p.words for p in r.pieces)
        times = Counter(w for p in r.pieces for w in range(p.start, p.start + p.words))
        assert all(0 <= w < r.size and n <= 3 for w, n in times.items())
        for p in r.pieces:
            blocks[p.shard].add((r.source, p.rank))
    targets = shared_out(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= max(1, 0.1 * targets[s])
    assert sum(map(len, blocks.values())) == len(set().union(*blocks.values()))
    counts = [len(blocks[s]) for s in range(8)]
    assert max(counts) - min(counts) <= 1
    texts = mixing.mixed_texts(mixed).collect()
    assert sum(len(t.text.split()) for t in texts) == sum(taken.values())
    assert [t.shard for t in texts] == sorted(t.shard for t in texts)


def test_reruns_agree_whatever_the_partitions(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, text string, target string").drop("text", "target")
    again = [mixing.mix(docs.repartition(n), ["doc_id", "size"]).collect() for n in (1, 5)]
    assert sorted(map(repr, again[0])) == sorted(map(repr, again[1]))


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix(docs, ["doc_id"]).collect() == []
    blank = spark.createDataFrame([(1, "a", 0), (2, None, None)], "doc_id long, source string, size long")
    assert [(r.target, r.pieces) for r in mixing.mix(blank, ["doc_id"]).collect()] == [(0.0, [])] * 2
