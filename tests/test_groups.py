"""Linked groups against a walk over all links."""

import random

from tessera.operators.groups import linked_groups


def test_groups_are_connected_parts(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1040))
    rng.shuffle(chain)
    links = [(a, 5000 + i) for i, pair in enumerate(zip(chain, chain[1:])) for a in pair]
    links += [(rng.randrange(100), rng.randrange(100, 170)) for _ in range(90)] + [(i, 9000) for i in range(2000, 2300)]
    label = {i: i for i, _ in links}
    changed = True
    while changed:
        smallest = {}
        for i, s in links:
            smallest[s] = min(smallest.get(s, i), label[i])
        changed = False
        for i, s in links:
            if smallest[s] < label[i]:
                label[i], changed = smallest[s], True
    got = linked_groups(spark.createDataFrame(links + links[:9], "item long, shared long"), "item", "shared").collect()
    assert sorted((r["item"], r["group"]) for r in got) == sorted(label.items())
    assert linked_groups(spark.createDataFrame([], "item long, shared long"), "item", "shared").collect() == []
