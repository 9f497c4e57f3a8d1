"""Tree walks: loops and missing managers are never reached, and depth has
no fixed limit."""

import random

from tessera.operators.hierarchy import subtree_totals, walk_down


def test_walk_skips_loops_and_orphans_and_goes_deep(spark):
    # Made-up staff: a chain of 120 levels under root 1, a three-person loop
    # (900-902) and a member whose manager does not exist (950).
    rows = [(1, None, 10.0)] + [(i, i - 1, 1.0) for i in range(2, 122)]
    rows += [(900, 902, 5.0), (901, 900, 5.0), (902, 901, 5.0), (950, 999, 7.0), (500, 1, None)]
    df = spark.createDataFrame(rows, "emp_id long, manager_id long, salary double")
    reached = walk_down(df, "emp_id", "manager_id", carry=("salary",))
    got = {r["emp_id"]: (r["level"], r["root_id"]) for r in reached.collect()}
    assert set(got) == set(range(1, 122)) | {500}
    assert got[121] == (120, 1) and got[500] == (1, 1)
    totals = {r["emp_id"]: (r["reports"], r["subtree_total"]) for r in subtree_totals(df, "emp_id", "manager_id", "salary").collect()}
    assert set(totals) == set(got)
    assert totals[1] == (121, 10.0 + 120 * 1.0)
    assert totals[121] == (0, 1.0) and totals[500] == (0, 0.0)


def test_totals_of_a_random_forest(spark):
    # Made-up staff: members hang under anyone before them, some under nobody.
    rng = random.Random(3)
    boss = {i: rng.choice([None, 5000, *range(max(0, i - 9), i)]) if i else None for i in range(400)}
    below = {i: [] for i in boss}
    for i in boss:
        at = i
        while at in boss:
            below[at].append(i)
            at = boss[at]
            if at is None:
                break
    lost = {j for i in boss if boss[i] == 5000 for j in below[i]}
    df = spark.createDataFrame([(i, b, float(i)) for i, b in boss.items()], "id long, boss long, pay double")
    got = {r["id"]: (r["direct_reports"], r["reports"], r["subtree_total"]) for r in subtree_totals(df, "id", "boss", "pay").collect()}
    assert got == {
        i: (sum(b == i for b in boss.values()), len(below[i]) - 1, float(sum(below[i]))) for i in boss if i not in lost
    }


def test_walk_refuses_a_cycle_reached_from_a_root(spark):
    # Made-up rows with a repeated id: 5 hangs under the root and also under 6,
    # whose manager is 5, so the walk would never end.
    import pytest

    rows = [(1, None), (5, 1), (6, 5), (5, 6)]
    df = spark.createDataFrame(rows, "emp_id long, manager_id long")
    with pytest.raises(ValueError):
        walk_down(df, "emp_id", "manager_id").count()
