"""Connected components on shapes with known answers."""

import random

from tally.operators import components
from tally.operators.components import connected_components


def by_hand(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            root[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in root}


def check(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == by_hand(edges)


def test_random_graph_star_and_odd_edges(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(150)]
    edges += [(1000, i) for i in range(1000, 1400)] + [(None, 1), (5, None), (5, 5), (7, 8), (8, 7), (7, 8)]
    check(spark, edges)
    check(spark, [(3, 3), (None, None)])


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    saved = []
    plain = components.Rounds.save
    monkeypatch.setattr(components.Rounds, "save", lambda self, df: saved.append(1) or plain(self, df))
    check(spark, [(i, i + 1) for i in range(5000)])
    assert len(saved) < 3 * 30
