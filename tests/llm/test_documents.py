"""Operators over documents, against plain statements of their rules.  All texts
here, credentials and card numbers included, are made up for the tests."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tessera.llm import (
    decontamination, jaccard_join, language, packing, personal_data, quality_sampling, tokens,
)

SCHEMA = "doc_id long, text string, lang string, score string"
ODD = [
    (900, None, "en", "x"), (901, "", None, "x"), (902, "   \n ", "en", None), (903, "12 34", "en", "x"),
    (904, "one", "en", "x"), (905, "one", "en", "x"), (906, "word " * 30000, "en", "x"),
]


def vocabulary() -> str:
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def random_text(rng: random.Random, n: int, letters: str = "abcdefg") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join("new" + str(rng.random())[2:8] if rng.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def copies() -> list[tuple]:
    """Groups of copies with few and many changes, and texts of their own."""
    rng, rows = random.Random(3), []
    for _ in range(12):
        base = random_text(rng, rng.choice((4, 7, 12, 40, 150)))
        rows += [edited(rng, base, rng.choice((0, 0.01, 0.03, 0.1))) for _ in range(8)]
    return [(i, t, "en", "x") for i, t in enumerate(rows)] + ODD


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_equal_all_pairs(spark, copies):
    sets = {i: shingles(t) for i, t, *_ in copies}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    docs = spark.createDataFrame(copies, SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len({find(i) for i in sets}) < len(sets) - 20


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for _ in range(3000):
        common, extra = int(rng.integers(3, 90)), int(rng.integers(0, 24))
        both = np.unique(rng.integers(0, 2**63, common + extra, dtype=np.uint64) * np.uint64(2))
        cut = int(rng.integers(0, extra + 1))
        a, b = both[: common + cut], np.r_[both[:common], both[common + cut :]]
        shared, union = common, len(a) + len(b) - common
        if len(a) >= 4 and shared < union and 100 * shared >= 80 * union:
            assert set(jaccard_join.signatures(np.sort(a))) & set(jaccard_join.signatures(np.sort(b)))


def test_many_short_copies_are_linked_in_little_memory():
    n, common = 6000, np.arange(15, dtype=np.uint64)
    table = pa.table({
        "key": np.arange(n) + 70, "n": np.full(n, 16), "side": np.zeros(n, np.int32),
        "shingles": pa.array([np.r_[common, np.uint64(100 + i)].tobytes() for i in range(n)], pa.binary()),
    })
    tracemalloc.start()
    links = jaccard_join._linked((pa.scalar(70), pa.scalar(0), pa.scalar(0)), table).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    reached = {70}
    for _ in range(3):
        reached |= {x for link in links for x in link.values() if reached & set(link.values())}
    assert reached == set(range(70, 70 + n)) and len(links) == n - 1
    assert peak < 400e6


def test_languages_are_told_apart_and_odd_rows_rejected(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train_dictionaries(docs.where("doc_id % 5 <> 0"))
    found = language.identify_language(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    odd = {r.doc_id: r for r in language.identify_language(spark.createDataFrame(ODD, SCHEMA), model).collect()}
    for i in (900, 901, 902, 903):
        assert (odd[i].lang_pred, odd[i].score, odd[i].accepted) == ("und", 0.0, False)
    assert language.identify_language(docs, {}).where("accepted").isEmpty()


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> str:
    out = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True, "ip": all(int(x) <= 255 for x in m[0].split(".") if kind == "ip"),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(out))


def test_personal_data_equals_plain_patterns(spark):
    texts = [
        "Mail a@b.c_d@e.f or x.y+z@mail.example.org. Call +1 (269) 555-0132!", "é 😀 4111 1111 1111 1111, 4111-1111-1111-1112",
        "10.0.0.1.2.3.4.5 999.1.1.1 0255.1.1.1", "+12 345 card 79927398713 37828224631000 5" + "0" * 30, "@@a@b a@b..c +1+2+3",
        "a" * 5000 + "@" + "b" * 5000 + " " + "1 " * 5000, "", " ".join(f"u{i}@h{i}.org" for i in range(400)),
    ]
    rng = random.Random(1)
    texts += ["".join(rng.choices("ab@.+- 0123456789()%_", k=200)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(999, None)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs).collect()
    for r in found:
        base = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.pii_spans if s.kind in BASE)
        assert base == plain_spans(r.text or ""), r.text[:80]


def test_account_numbers_context_and_redaction(spark):
    docs = spark.createDataFrame(
        [(1, "My bank account: DE89 3704 0044 0532 0130 00."), (2, "DE88370400440532013000"), (3, None)], "doc_id long, text string"
    )
    found = personal_data.find_personal_data(docs)
    spans = {r.doc_id: r.pii_spans for r in found.collect()}
    assert [s.kind for s in spans[1]] == ["iban"] and spans[1][0].score > personal_data.CONFIRMED
    assert not spans[2] and not spans[3]
    texts = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert texts == {1: "My bank account: [IBAN].", 2: "DE88370400440532013000", 3: None}


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers, made up or from public descriptions of the format.
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    behind = ["", ".", " BIC COBADEFFXXX", " EUR 50", " 2024 paid", " I paid", " GB82WEST12345698765432"]
    texts = [(n, f"To {n}{b}") for n in numbers for b in behind]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "number string, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = [r.text[s.start : s.end] for s in r.pii_spans if s.kind == "iban"]
        assert spans == [r.number] + ["GB82WEST12345698765432"] * r.text.endswith(behind[-1]), r.text


def test_benchmark_items_are_found_whole_or_slightly_changed(spark):
    rng = random.Random(9)
    items = [(i, random_text(rng, n)) for i, n in enumerate((20, 35, 35, 60))] + [(8, "too short"), (9, None)]
    own = [random_text(rng, 80, "hijklmn") for _ in range(4)]
    changed = items[3][1].split()
    changed[30] = "other"
    rows = [
        (1, f"{own[0]} {items[0][1].upper()}! {own[1]}"), (2, items[1][1]), (3, f"{own[2]} {' '.join(changed)}"), (4, own[3]),
        (5, own[0] + " " + items[2][1][:40]), (6, " ".join([items[1][1]] * 3)), *[r[:2] for r in ODD],
    ]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaked_items(docs, bench).collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 3), (6, 1)}
    assert found[1, 0].first_word == 80 and found[1, 0].similarity == 1 and 0.8 <= found[3, 3].similarity < 1
    assert decontamination.leaked_items(docs, bench.limit(0)).isEmpty()


def test_benchmark_items_with_one_word_changed_are_all_found(spark):
    rng = random.Random(12)
    items = [(i, random_text(rng, 49)) for i in range(20)]
    rows = []
    for i in range(600):
        words = items[i % 20][1].split()
        words[rng.randint(4, 44)] = f"other{i}"
        rows.append((i, " ".join(words)))
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, bench).collect()}
    assert found == {(i, i % 20) for i in range(600)}


def test_pipeline_sequences_hold_the_ids_of_every_text(spark, copies):
    rows = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(copies, SCHEMA), "").collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(r.ids) == r.length
        ids.setdefault(r.doc_id, []).extend(r.ids)
    for (i, *_), x in zip(copies, tokens.word_encoder(vocabulary()).encode([t for _, t, *_ in copies])):
        assert ids[i] == [*np.frombuffer(x, "<u4"), packing.END_ID]


def test_one_row_of_each_group_of_copies_stays(spark):
    text = random_text(random.Random(6), 30)
    rows = [(1, text), (1, text), (2, text), (3, "another text"), (3, "another text"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, text), (3, "another text"), (4, None)]


def test_documents_that_share_an_id_or_have_none_are_judged_by_text(spark):
    rng = random.Random(7)
    a, b, c = (random_text(rng, 30) for _ in range(3))
    rows = [(1, a), (1, b), (None, c), (None, a + " end"), (None, "something else"), (2, b), (3, c)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (3, c), (None, "something else")], key=str)


def test_stages_keep_the_documents_own_columns(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").selectExpr(
        "doc_id", "text", "lang", "source", "n_chars", "'own' as score", "'own' as accepted", "'own' as lang_pred", "'own' as similarity"
    )
    for _, stage in corpus_pipeline.STAGES[:4]:
        for some in (docs.limit(60), docs.limit(0)):
            left = stage(spark, some, mid_dir)
            assert left.columns == docs.columns
            rows = left.collect()
            assert all((r.score, r.accepted, r.lang_pred, r.similarity) == ("own",) * 4 for r in rows)
            assert bool(rows) == (some is not None and not some.isEmpty())


def test_numerals_are_no_letters(spark):
    model = {"en": b"one two", "de": b"eins zwei"}
    docs = spark.createDataFrame([(1, "½ ²"), (2, "Ⅷ 12"), (3, "½ one")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify_language(docs, model).orderBy("doc_id").collect()] == [True, True, False]


def test_packed_pieces_rebuild_every_text(spark, copies):
    from tokenizers import Tokenizer

    plain, text = Tokenizer.from_str(vocabulary()), "Thé.\nIt'S!! don't. ÀB,, x.) <|endoftext|> Ab3! İΣ ²"
    docs = spark.createDataFrame([*copies, (950, text, None, None)], SCHEMA)
    rows = packing.pack(packing.token_pieces(docs, vocabulary(), with_ids=True)).collect()
    ids, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t, *_ in [*copies, (950, text)]:
        assert ids[i] == plain.encode(t or "", add_special_tokens=False).ids + [packing.END_ID]
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == list(ends[:-1]) and ends[-1] <= packing.SEQUENCE


def test_packing_plan_places_each_rank_once_with_little_waste():
    rng = np.random.default_rng(2)
    sizes = np.r_[rng.integers(1, 257, 4000), np.full(900, 129), np.full(5, 256)]
    histogram = {int(s): int(n) for s, n in zip(*np.unique(sizes, return_counts=True))}
    plan, fill = packing.packing_plan(histogram), {}
    for s, n in histogram.items():
        ranks = sorted((a, b) for size, a, b, *_ in plan if size == s)
        assert ranks[0][0] == 0 and ranks[-1][1] == n and all(x[1] == y[0] for x, y in zip(ranks, ranks[1:]))
    for size, a, b, first, each in plan:
        for k in range(b - a):
            fill[first + k // each] = fill.get(first + k // each, 0) + size
    assert max(fill.values()) <= 256 and len(fill) <= 1.02 * max(sizes.sum() / 256, (sizes > 128).sum())
    assert packing.packing_plan({}) == []


def test_sample_prefers_texts_like_the_target(spark):
    rng = random.Random(4)
    rows = [(i, random_text(rng, 40, "abc" if i % 2 else "xyz"), i % 2 == 1 and i < 60) for i in range(200)]
    rows += [(900, None, None), (901, "", False), (901, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    got = quality_sampling.resample(docs, "good").collect()
    assert len(got) == len(rows) and sum(r.selected for r in got) == -(-len(rows) // 2)
    chosen = [r for r in got if r.selected and r.doc_id < 900]
    assert sum(r.doc_id % 2 for r in chosen) > 0.9 * len(chosen)
    again = quality_sampling.resample(docs.repartition(5), "good").where("selected").collect()
    assert sorted(r.doc_id for r in again) == sorted(r.doc_id for r in got if r.selected)
