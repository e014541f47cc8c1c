"""Strong components and core numbers against plain searches on random graphs."""

import random
from tally.plans.graph import follow_core_numbers, follow_strong_components
from tests.conftest import rows


def follows(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(75)]
    edges += [(100 + i, 100 + (i + 1) % 12) for i in range(12)]  # a ring
    edges += [(200 + i, 201 + i) for i in range(8)] + [(305 - i, 304 - i) for i in range(5)]  # chains up and down
    edges += [(a, b) for a in range(400, 406) for b in range(400, 406)] + [(400, 500 + i) for i in range(30)]
    edges += [(None, 1), (2, None), (900, 900), (3, 4), (4, 3), (3, 4)]
    return edges, spark.createDataFrame(edges, "id bigint, fr bigint").repartition(3)


def test_strong_components(spark):
    edges, df = follows(spark, 1)
    known = [(a, b) for a, b in edges if a is not None and b is not None]
    nodes = {n for e in known for n in e}
    reach = {n: {n} for n in nodes}
    for _ in nodes:
        for followed, follower in known:
            reach[follower] |= reach[followed]
    expected = [(n, min(m for m in reach[n] if n in reach[m])) for n in sorted(nodes)]
    assert rows(follow_strong_components(df)) == expected
    assert len({c for _, c in expected}) < len(expected)


def test_core_numbers(spark):
    edges, df = follows(spark, 2)
    near = {}
    for a, b in edges:
        if None not in (a, b) and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected, k = {}, 1
    while near:
        # Take away users with fewer than k links until all others have k.
        few = next((n for n in near if len(near[n]) < k), None)
        if few is None:
            k += 1
            continue
        expected[few] = k - 1
        for other in near.pop(few):
            near[other].discard(few)
    assert rows(follow_core_numbers(df)) == sorted(expected.items())


def test_no_links(spark):
    empty = spark.createDataFrame([(None, 3)], "id bigint, fr bigint")
    assert rows(follow_strong_components(empty)) == rows(follow_core_numbers(empty)) == []
