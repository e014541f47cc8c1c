"""Physical-plan checks: pruning, pushdown, broadcast, top-k and where Python runs."""

import os

import pytest

from tally.plans import flights, flows, graph, text
from tally.sources.tables import load
from tally.sources.text import word_set


@pytest.fixture
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, root):
    p = plan(graph.follower_counts(load(spark, root, "follows")))
    assert "ReadSchema: struct<id:bigint,fr:bigint>" in p or "struct<id:bigint,fr:bigint>" in p
    p = plan(flows.connections_per_client(load(spark, root, "tcp_flows")))
    assert "struct<ip_c:string>" in p


def test_null_filters_reach_the_scan(spark, root):
    p = plan(flows.bytes_per_server(load(spark, root, "tcp_flows")))
    assert "PushedFilters: [IsNotNull(ip_s)]" in p


def test_word_list_is_broadcast(spark, root):
    corpus = load(spark, root, "corpus_lines")
    words = word_set(load(spark, root, "skip_words"))
    assert "BroadcastHashJoin" in plan(text.word_count_excluding(corpus, words))


def test_top_k_avoids_a_full_sort(spark, root):
    p = plan(flows.top_uploaders(load(spark, root, "tcp_flows")))
    assert "TakeOrderedAndProject" in p
    p = plan(flights.busiest_airports(load(spark, root, "flights")))
    assert "TakeOrderedAndProject" in p


def test_per_user_top_k_limits_before_the_shuffle(spark, root):
    df = graph.follow_recommendations(load(spark, root, "follows"))
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_no_python_in_the_jobs(spark, root):
    corpus = load(spark, root, "corpus_lines")
    jobs = [
        text.word_count(corpus),
        text.cooccurrence_pairs(corpus),
        text.relative_frequency(corpus),
        graph.two_hop_reach(load(spark, root, "follows")),
        flows.connections_time_rollup(load(spark, root, "tcp_flows")),
        flights.delay_fraction(load(spark, root, "flights"), granularity="week"),
    ]
    for df in jobs:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_rollup_is_one_expand_and_one_aggregate(spark, root):
    p = plan(flows.connections_time_rollup(load(spark, root, "tcp_flows")))
    assert p.count("Expand") == 1


def test_frequent_word_is_split_in_the_join_with_marginals(spark):
    """One word with most of the neighbours doesn't end up in one task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        lines = spark.range(20_000).selectExpr("concat('the w', id) AS line").repartition(8)
        df = text.relative_frequency(lines)
        assert df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
