"""Transfer posting against a batch-at-a-time statement of the rule."""

import collections
import random

import pytest

from tessera.plans import ledger
from tessera.sources.store import read_current
from tessera.sources.tables import read_table


def _sequential(rows):
    by_batch = collections.defaultdict(list)
    accounts = set()
    for r in rows:
        if r["amount_cents"] <= 0 or r["from_account_id"] == r["to_account_id"]:
            continue
        by_batch[r["batch_id"]].append(r)
        accounts.add(r["to_account_id"])
        if r["from_account_id"] is not None:
            accounts.add(r["from_account_id"])
    bal = collections.defaultdict(int)
    accepted = {}
    for b in sorted(by_batch):
        d = collections.defaultdict(int)
        for r in by_batch[b]:
            if r["from_account_id"] is not None:
                d[r["from_account_id"]] -= r["amount_cents"]
            d[r["to_account_id"]] += r["amount_cents"]
        ok = all(bal[k] + v >= 0 for k, v in d.items())
        accepted[b] = ok
        if ok:
            for k, v in d.items():
                bal[k] += v
    return {a: bal[a] for a in accounts}, accepted


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_post_transfers(spark, request, folder, scratch):
    d = request.getfixturevalue(folder)
    rows = [r.asDict() for r in read_table(spark, d, "transfer").collect()]
    expected, accepted = _sequential(rows)
    got = {r["account_id"]: r["balance_cents"] for r in ledger.post_transfers(spark, d, out_dir=scratch).collect()}
    assert got == expected
    status = {r["batch_id"]: r["accepted"] for r in read_current(spark, scratch, name="batch_status").collect()}
    assert status == accepted
    deposits = sum(
        r["amount_cents"] for r in rows
        if r["from_account_id"] is None and r["amount_cents"] > 0 and accepted.get(r["batch_id"])
    )
    assert sum(got.values()) == deposits


def test_overdraft_rejects_whole_batch(spark):
    # Made-up ledger: batch 2 would overdraw account 2, so neither of its legs applies.
    t = spark.createDataFrame(
        [
            (1, 1, None, 1, 1000), (2, 1, None, 2, 500),
            (3, 2, 1, 2, 300), (4, 2, 2, 3, 900),
            (5, 3, 1, 3, 200), (6, 3, 3, 3, 50), (7, 3, 1, 2, -5),
        ],
        "transfer_id long, batch_id long, from_account_id long, to_account_id long, amount_cents long",
    )
    status = {r["batch_id"]: r["accepted"] for r in ledger.batch_decisions(ledger.transfer_legs(t)).collect()}
    assert status == {1: True, 2: False, 3: True}


def _chained(batches):
    """Made-up transfers in which most batches can fail because of the one before."""
    rng, rows = random.Random(batches), []
    for b in range(1, batches + 1):
        if b % 7 == 1:
            rows.append((b, None, rng.randrange(12), rng.randrange(50, 400)))
        rows += [(b, rng.randrange(12), rng.randrange(12), rng.randrange(1, 120)) for _ in range(2)]
    rows += [(b, 100 + b, 101 + b, 5) for b in range(1, batches, 9)] + [(b, None, 100 + b, b % 3 * 5) for b in range(1, batches, 9)]
    return [(i, *r) for i, r in enumerate(rows)]


@pytest.mark.parametrize("at_once", [1_000_000, 40])
def test_passes_stay_level_as_batches_grow(spark, monkeypatch, at_once):
    monkeypatch.setattr(ledger, "LEGS_AT_ONCE", at_once)
    passes, real = [], ledger._settled_groups
    monkeypatch.setattr(ledger, "_settled_groups", lambda legs: passes.append(1) or real(legs))
    needed = []
    for batches in (60, 600) if at_once > 1000 else (60,):
        columns = ["transfer_id", "batch_id", "from_account_id", "to_account_id", "amount_cents"]
        rows = _chained(batches)
        table = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in columns))
        status = ledger.batch_decisions(ledger.transfer_legs(table))
        assert {r["batch_id"]: r["accepted"] for r in status.collect()} == _sequential([dict(zip(columns, r)) for r in rows])[1]
        needed.append(len(passes))
        passes.clear()
    assert needed == [1, 1] if at_once > 1000 else needed[0] > 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_account_statement(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = [r.asDict() for r in read_table(spark, d, "transfer").collect()]
    final, accepted = _sequential(rows)
    net = collections.defaultdict(int)
    for r in rows:
        if r["amount_cents"] <= 0 or r["from_account_id"] == r["to_account_id"] or not accepted.get(r["batch_id"]):
            continue
        if r["from_account_id"] is not None:
            net[(r["from_account_id"], r["batch_id"])] -= r["amount_cents"]
        net[(r["to_account_id"], r["batch_id"])] += r["amount_cents"]
    expected, running = {}, collections.defaultdict(int)
    for (a, b) in sorted(net, key=lambda k: (k[0], k[1])):
        running[a] += net[(a, b)]
        expected[(a, b)] = (net[(a, b)], running[a])
    got = {(r["account_id"], r["batch_id"]): (r["change_cents"], r["balance_cents"])
           for r in ledger.account_statement(spark, d).collect()}
    assert got == expected
    assert all(v >= 0 for _, v in got.values())
