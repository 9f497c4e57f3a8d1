"""Change-feed jobs against a one-change-at-a-time statement of their rules."""

import math

import pytest

import brute
from tessera.plans import changes as C
from tessera.sources.store import read_current
from tessera.sources.tables import read_table


def _nn(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def _tables(spark, d):
    st = [r.asDict() for r in read_table(spark, d, "student").collect()]
    ch = [r.asDict() for r in read_table(spark, d, "student_change").collect()]
    return st, ch


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_apply_student_changes(spark, request, folder, scratch):
    d = request.getfixturevalue(folder)
    st, ch = _tables(spark, d)
    expected, audit, rejected = brute.replay(st, ch)
    got = {r["student_id"]: r.asDict() for r in C.apply_student_changes(spark, d, out_dir=scratch).collect()}
    assert set(got) == set(expected)
    cols = ("first_name", "last_name", "email", "birth_date", "gpa", "dept_id", "status", "updated_at")
    for k, row in expected.items():
        assert tuple(_nn(got[k][c]) for c in cols) == tuple(_nn(row[c]) for c in cols), k
    stored_audit = read_current(spark, f"{scratch}/audit").count()
    stored_rejects = read_current(spark, f"{scratch}/rejected").count()
    assert stored_audit == len(audit) and stored_rejects == len(rejected)
    assert stored_audit + stored_rejects == len(ch)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_view_write_through(spark, request, folder):
    d = request.getfixturevalue(folder)
    st, ch = _tables(spark, d)
    expected = brute.write_through(st, ch)
    got = {r["student_id"]: r.asDict() for r in C.student_view_write_through(spark, d).collect()}
    assert set(got) == set(expected)
    for k, row in expected.items():
        for c in ("first_name", "last_name", "email", "gpa", "dept_id", "status"):
            assert _nn(got[k][c]) == _nn(row[c]), (k, c)


def test_write_through_edge_sequences(spark):
    # Made-up rows: a re-insert after a delete, inserts of present keys,
    # a NULL name, and a name without a space.
    base = spark.createDataFrame(
        [(1, "Ann", "Lee", "a@x", 3.0, 1, "active"), (2, "Bo", "Ma", "b@x", 2.0, 2, "active")],
        "student_id long, first_name string, last_name string, email string, gpa double, dept_id long, status string",
    )
    changes = spark.createDataFrame(
        [
            (1, "insert", 1, 3.9, "Zed Q"),
            (1, "delete", 2, None, None),
            (1, "update", 3, 1.0, "Nope X"),
            (1, "insert", 4, 2.5, "Cy Di Ro"),
            (1, "insert", 5, 2.0, "Late One"),
            (1, "update", 6, 2.7, None),
            (3, "insert", 7, 1.5, None),
            (3, "update", 8, 1.6, "Solo"),
            (4, "insert", 9, 3.3, "Mono"),
            (2, "delete", 10, None, None),
            (2, "delete", 11, None, None),
        ],
        "student_id long, op string, change_id long, gpa double, full_name string",
    )
    got = {r["student_id"]: r.asDict() for r in C.view_write_through(base, changes).collect()}
    assert set(got) == {1, 4}
    assert (got[1]["first_name"], got[1]["last_name"], got[1]["gpa"], got[1]["email"]) == ("Cy", "Di Ro", 2.7, None)
    assert (got[4]["first_name"], got[4]["last_name"], got[4]["gpa"]) == ("Mono", None, 3.3)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_audit_diff_and_latest(spark, request, folder):
    d = request.getfixturevalue(folder)
    st, ch = _tables(spark, d)
    first = min(c["batch_id"] for c in ch)
    after, _, _ = brute.replay(st, [c for c in ch if c["batch_id"] == first])
    before = {s["student_id"]: s for s in st}
    expected = {}
    for k in set(before) | set(after):
        if k not in before:
            expected[k] = "INSERT"
        elif k not in after:
            expected[k] = "DELETE"
        elif any(_nn(before[k][c]) != _nn(after[k][c]) for c in brute.VALUE_COLS):
            expected[k] = "UPDATE"
    diff = C.student_audit_diff(spark, d)
    assert {r["student_id"]: r["action"] for r in diff.collect()} == expected
    latest = C.audit_latest_entries(spark, d, n=5).collect()
    ids = sorted(expected)
    assert [r["student_id"] for r in sorted(latest, key=lambda r: r["log_id"])] == ids[-5:]
    assert [r["log_id"] for r in sorted(latest, key=lambda r: r["log_id"])] == list(range(len(ids) - 4, len(ids) + 1))


def test_student_history_keeps_every_version(spark, small_dir):
    from tessera.plans.changes import student_history

    students = [r.asDict() for r in read_table(spark, small_dir, "student").collect()]
    changes = [r.asDict() for r in read_table(spark, small_dir, "student_change").collect()]
    _, audit, _ = brute.replay(students, changes)
    by_id = {c["change_id"]: c for c in changes}
    versions = {s["student_id"]: [[*(s[v] for v in brute.VALUE_COLS), None, None, None]] for s in students}
    for change_id, _, _, new in audit:
        c = by_id[change_id]
        mine = versions.setdefault(c["student_id"], [])
        if mine and mine[-1][-1] is None:
            mine[-1][-1] = c["changed_at"]
        if new is not None:
            mine.append([*(new[v] for v in brute.VALUE_COLS), change_id, c["changed_at"], None])
    expected = {(k, i + 1): tuple(v) for k, vs in versions.items() for i, v in enumerate(vs)}
    got = {(r[0], r[1]): tuple(r[2:]) for r in student_history(spark, small_dir).collect()}
    assert got == expected
