"""Communities: planted ones are found, and small graphs are divided about as well as possible."""

import random
from collections import Counter

from tally.plans.graph import follow_communities


def modularity(pairs, group):
    total = sum(pairs.values())
    degree = Counter()
    for (a, b), w in pairs.items():
        degree[group[a]] += w
        degree[group[b]] += w
    inside = sum(w for (a, b), w in pairs.items() if group[a] == group[b])
    return inside / total - sum(k * k for k in degree.values()) / (2 * total) ** 2


def divisions(nodes):
    """Every way to divide ``nodes`` into groups."""
    if not nodes:
        yield {}
        return
    for rest in divisions(nodes[1:]):
        for group in {*rest.values(), nodes[0]}:
            yield {nodes[0]: group, **rest}


def found_groups(spark, follows):
    got = follow_communities(spark.createDataFrame(follows, "id bigint, fr bigint").repartition(3)).collect()
    group = {r.node: r.community for r in got}
    assert len(group) == len(got)
    assert all(min(n for n in group if group[n] == c) == c for c in group.values())
    return group


def test_planted_communities(spark):
    rng = random.Random(1)
    follows = []
    for _ in range(3000):
        a = rng.randrange(300)
        b = a // 30 * 30 + rng.randrange(30) if rng.random() < 0.85 else rng.randrange(300)
        follows.append((a, b))
    follows += [(None, 1), (2, None), (999, 999), (7, 8), (7, 8)]
    group = found_groups(spark, follows)
    assert 999 not in group
    assert sum(group[n] == n // 30 * 30 for n in group) >= 0.98 * len(group)


def test_close_to_the_best_division(spark):
    rng = random.Random(4)
    follows = [(a, b) for a in range(9) for b in range(9) if a != b and rng.random() < (0.7 if a // 3 == b // 3 else 0.12)]
    pairs = Counter((min(e), max(e)) for e in follows)
    best = max(modularity(pairs, g) for g in divisions(sorted({n for p in pairs for n in p})))
    assert modularity(pairs, found_groups(spark, follows)) >= best - 0.03


def test_no_links(spark):
    assert found_groups(spark, [(3, 3), (None, 4)]) == {}
