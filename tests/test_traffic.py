"""Steady stretches against every possible choice of levels."""

import random
from itertools import product

import numpy as np

from tally.plans.traffic import steady_levels, traffic_changes
from tests.conftest import rows

HOUR = 3_600_000


def test_best_of_all_choices():
    rng = random.Random(1)
    for _ in range(400):
        values = [rng.choice([0, 0, 1, 2, 5, 9]) for _ in range(rng.randrange(1, 7))]
        cost = rng.choice([1, 2, 3, 7])

        def total(levels):
            return sum(abs(v - l) for v, l in zip(values, levels)) + cost * sum(a != b for a, b in zip(levels, levels[1:]))

        best = min(product(range(10) if len(values) < 5 else sorted(set(values)), repeat=len(values)), key=lambda l: (total(l), l))
        assert steady_levels(np.array(values), np.ones(len(values), np.int64), cost).tolist() == list(best)


def test_clients(spark):
    schema = "ip_c string, first_time_abs double, unique_bytes_c bigint, unique_bytes_s bigint"
    start = 450_000 * HOUR
    high = [("a", start + h * HOUR + 5.5, 3_000_000, None if h % 2 else 0) for h in range(5)] * 2
    low = [("a", start + 100_005.0 * HOUR, 10, 20)]
    odd = [("b", start + 0.0, None, None), ("c", None, 1, 1), ("c", float("nan"), 1, 1)]
    got = rows(traffic_changes(spark.createDataFrame(high + low + odd, schema)))
    assert got == [
        ("a", start, 5, 30_000_000, 6_000_000), ("a", start + 5 * HOUR, 100_001, 30, 0), ("b", start, 1, 0, 0),
    ]
