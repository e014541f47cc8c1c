"""Pairs are formed where they are added up, so no row per pair goes between machines."""

import numpy as np
import pyarrow as pa
import pytest

from tally.operators.pair_cells import _crossed_cells, _packed_cells, unordered_pairs
from tally.operators.pair_counts import packed, unpacked
from tally.plans import graph, text
from tests.conftest import lines_df, rows


def test_each_pair_is_counted_once_over_all_groups(spark):
    groups = spark.createDataFrame(
        [([(i, 1) for i in range(40)],), ([(3, 2), (5, 3)],), ([(7, 4)],)], "items array<struct<item: int, n: bigint>>"
    )
    found = {frozenset((a, b)): n for a, b, n in rows(unordered_pairs(groups), "a", "b", "count")}
    assert len(found) == unordered_pairs(groups).count() == 40 * 39 // 2
    assert found.pop(frozenset((3, 5))) == 7
    assert set(found.values()) == {1}


def test_listed_pairs_stand_once_on_either_side(spark):
    groups = spark.createDataFrame(
        [([(i, 1) for i in range(40)],), ([(3, 2), (5, 3)],), ([(7, 4)],)], "items array<struct<item: int, n: bigint>>"
    )
    found = [(r["a"], b, n) for r in unordered_pairs(groups, listed=True).collect() for b, n in zip(r["b"], r["count"], strict=True)]
    assert sorted(found) == [(a, b, 7 if {a, b} == {3, 5} else 1) for a in range(40) for b in range(40) if a != b]


def test_fields_can_come_apart_from_the_groups(spark):
    groups = spark.createDataFrame([([(i, 1) for i in range(40)],), ([(3, 1), (50, 1)],)], "items array<struct<item: int, n: bigint>>")
    known = spark.range(5, 45).selectExpr("cast(id AS int) AS item", "id * id AS square", "-id AS less")
    found = unordered_pairs(groups, "square", "less", known=known)
    assert {frozenset((r["a"], r["b"])) for r in found.collect()} == {frozenset((a, b)) for a in range(5, 40) for b in range(5, a)}
    assert found.where("count <> 1 OR square_a <> a * a OR square_b <> b * b OR less_a <> -a OR less_b <> -b").isEmpty()
    assert found.count() == 35 * 34 // 2


def test_follower_counts_are_not_sent_with_every_edge(spark):
    edges = spark.createDataFrame([(a, f) for a in (1, 2) for f in range(10, 15)], "id bigint, fr bigint")
    plan = graph.audience_overlap(edges)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Join" not in plan


def test_stripes_need_no_row_per_pair(spark):
    plan = text.cooccurrence_stripes(lines_df(spark, ["a b a", "a c"]))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Generate" not in plan


def test_groups_travel_together_and_name_an_item_once():
    n, items = 1000, ["a", "b", "c", "d"]
    rows = pa.table({"item": [items] * n, "n": [[1, 1, 2, 300]] * n, "block": pa.array([[0, 0, 1, 2]] * n, pa.list_(pa.int32()))})
    cells = [row for batch in _packed_cells(rows, 4, []) for row in batch.to_pylist()]
    assert sorted((c["cell"], sorted(c["item"])) for c in cells) == [(0, ["a", "b"]), (1, ["a", "b", "c"]), (3, ["a", "b", "d"]), (4, ["c", "d"])]
    # 29 bytes for each group's places, weights and list lengths, and one more for each of the 21 columns of numbers.
    assert sum(len(v) for c in cells for v in c.values() if isinstance(v, bytes)) == 29 * n + 21


def test_a_key_is_sent_once_to_each_task_at_most(spark):
    items = spark.range(1000)
    cells = _crossed_cells(items.selectExpr("1 AS key", "id AS a"), items.selectExpr("1 AS key", "id AS b"))
    pairs = [(a, b) for r in cells.collect() for a in r["l"] for b in r["r"]]
    assert len(pairs) == len(set(pairs)) == 1000 * 1000
    assert 1 < cells.count() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("most", [0, 127, 128, 40_000, 2**31, 2**62])
def test_packed_numbers_come_back(most):
    values = np.array([0, most, 1])
    assert unpacked(pa.scalar(packed(values))).tolist() == values.tolist()


JOBS = {
    "pairs": text.cooccurrence_pairs,
    "stripes": text.cooccurrence_stripes,
    "relative": text.relative_frequency,
    "normalized": lambda lines: text.relative_frequency(lines, normalize=True),
    "words only": lambda lines: text.relative_frequency(lines, words_only=True),
    "lines": text.cooccurrence_key_value_lines,
    "no empty": lambda lines: text.cooccurrence_pairs(lines, drop_empty=True),
    "top": text.top_cooccurring_pairs,
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_pairs_are_not_shuffled_one_by_one(spark, job):
    plan = job(lines_df(spark, ["a b a", "a c"]))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange" in line and "neighbor" in line]
    assert "cell" in plan and not dealt


GRAPH_JOBS = {
    "two hops": graph.two_hop_reach,
    "reach size": graph.two_hop_reach_size,
    "recommendations": graph.follow_recommendations,
    "audience": graph.audience_overlap,
}


@pytest.mark.parametrize("job", GRAPH_JOBS.values(), ids=GRAPH_JOBS)
def test_user_pairs_are_formed_in_their_cell(spark, job):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "id bigint, fr bigint")
    assert "direct_shuffle_partition_id(cell" in job(edges)._jdf.queryExecution().executedPlan().toString()
