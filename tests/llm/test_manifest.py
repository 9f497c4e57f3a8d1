"""The stored tree against one hashed level by level.  All rows are made up."""

import hashlib
import random
import zlib

import pytest

from tessera.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root and, for each leaf, its runs as (others before, others after)."""
    at, runs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k - k % 3
            runs[i].append((nodes[run:k], nodes[k + 1 : run + 3]))
            at[i] = k // 3
        nodes = [h(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], runs


def expected(rows):
    """rows: (doc_id, source, lang, n_chars, text)"""
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for g in groups.values():
        g.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {s: tree([leaf(r) for r in groups[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    out = []
    for s, upper in zip(names, above):
        for r, lower in zip(groups[s], trees[s][1]):
            path, got = lower + upper, r
            if r[0] is not None and r[4] and zlib.crc32(str(r[0]).encode()) % 2 == 0:
                got = (*r[:4], r[4].replace("\n", ""))
            node = leaf(got)
            for before, after in path:
                node = h(*before, node, *after)
            proof = h(*[d for before, after in path for d in before + after])
            out.append((r[0], leaf(r), trees[s][0], root, proof, node, node == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", range(1, 9))
def test_places_are_a_permutation_with_the_upper_half_first(levels):
    nodes = [(d, i) for d in range(levels) for i in range(3**d)]
    places = {manifest.address(levels, d, i): d for d, i in nodes}
    assert sorted(places) == list(range(len(nodes)))
    upper = levels // 2
    assert all(places[p] < upper for p in range((3**upper - 1) // 2)) or levels == 1


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 27, 28, 80, 700])
def test_stored_tree_equals_hashing_by_level(n):
    leaves = [hashlib.sha256(str(i).encode()).digest() for i in range(n)]
    root, runs = tree([d.hex() for d in leaves])
    levels = manifest.levels_for(n)
    store = manifest.build(leaves, levels)
    assert store[:32].hex() == root
    for d, (siblings, steps), path in zip(leaves, manifest.paths(store, levels, n, ("", b"")), runs):
        assert siblings == "".join(x for before, after in path for x in before + after)
        assert manifest.fold(d, siblings, steps).hex() == root


def written(spark, path, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string, key string, place string"
    spark.createDataFrame([(*r, "own", "own") for r in rows], schema).write.parquet(f"{path}/documents.parquet")
    return sorted((tuple(r) for r in manifest.document_proofs(spark, path).collect()), key=repr)


def test_proofs_of_odd_rows_over_several_tiers(spark, scratch, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 3)
    monkeypatch.setattr(manifest, "BLOCK", 9)
    rng = random.Random(8)
    sources = [None, "", "a", "é", "Z", "=", "￿", "😀", *(f"s{i}" for i in range(12))]
    rows = [
        (i, rng.choice(sources) if i % 3 else "hot", rng.choice([None, "en"]), rng.choice([None, i]), f"line {i}\n" * (i % 4))
        for i in range(600)
    ]
    rows += [(7, "hot", "en", 1, None), (7, "hot", "en", 1, "x\ny"), (None, "hot", None, None, "no id\n"), (None, None, None, None, None)]
    rows += rows[:5] + [(9001, "single", "en", 3, "a\nb")]
    assert written(spark, scratch, rows) == expected(rows)


def test_no_documents(spark, scratch):
    assert written(spark, scratch, []) == []
