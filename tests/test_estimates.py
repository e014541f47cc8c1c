"""Estimating and learned jobs, checked against exact answers on the sample tables."""

import bisect
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tally.plans import flights, flows, graph, learn, text
from tally.sources.tables import load
from tests.conftest import rows


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_approx_distinct_followers_within_5_percent(spark, root):
    edges = load(spark, root, "follows")
    got = dict(rows(graph.approx_distinct_followers(edges)))
    exact = dict(
        rows(
            edges.where("id is not null and fr is not null")
            .groupBy("id")
            .agg(F.countDistinct("fr"))
        )
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_two_hop_reach_within_5_percent(spark, root):
    edges = load(spark, root, "follows")
    got = dict(rows(graph.approx_two_hop_reach_size(edges)))
    exact = dict(rows(graph.two_hop_reach_size(edges)))
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_distinct_clients_within_5_percent(spark, root):
    df = load(spark, root, "tcp_flows")
    got = dict(rows(flows.approx_distinct_clients_per_domain(df)))
    exact = dict(
        rows(df.where("fqdn is not null and ip_c is not null").groupBy("fqdn").agg(F.countDistinct("ip_c")))
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_distinct_words_within_3_percent(spark, root):
    corpus = load(spark, root, "corpus_lines")
    got = dict(rows(text.approx_distinct_words(corpus)))
    per_file = dict(rows(text.word_count_per_file(corpus).groupBy("file_name").count()))
    files = {r[0] for r in corpus.select("file_name").distinct().collect()}
    exact = {f: per_file.get(f, 0) for f in files}
    exact[None] = text.word_count(corpus).count()
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.03 * v for k, v in exact.items())


def test_approx_top_words_bounds(spark, root):
    corpus = load(spark, root, "corpus_lines")
    exact = dict(rows(text.word_count(corpus)))
    total = sum(exact.values())
    got = dict(rows(text.approx_top_words(corpus)))
    assert len(got) == min(100, len(exact))
    slack = total / 10000
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + slack
    kth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    assert all(w in got for w, c in exact.items() if c > kth + slack)


def _rank_ok(values, got, q, n):
    values = sorted(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    target = q * n
    return lo <= target + 0.01 * n + 1 and hi >= target - 0.01 * n - 1


def test_upload_percentiles_rank_error(spark, root):
    df = load(spark, root, "tcp_flows")
    values = defaultdict(list)
    for ip, b in df.where("ip_c is not null and unique_bytes_c is not null").select("ip_c", "unique_bytes_c").collect():
        values[ip].append(b)
    got = {r[0]: (r[1], r[2]) for r in flows.approx_upload_percentiles(df).collect()}
    assert set(got) == set(values)
    for ip, (p50, p95) in got.items():
        n = len(values[ip])
        assert _rank_ok(values[ip], p50, 0.5, n) and _rank_ok(values[ip], p95, 0.95, n)


def test_delay_percentiles_rank_error(spark, root):
    df = load(spark, root, "flights")
    values = defaultdict(list)
    sel = df.where("carrier is not null and year is not null and adelay is not null")
    for c, y, a in sel.select("carrier", "year", "adelay").collect():
        values[(c, y)].append(a)
    got = {(r[0], r[1]): (r[2], r[3]) for r in flights.approx_delay_percentiles(df).collect()}
    assert set(got) == set(values)
    for k, (p50, p90) in got.items():
        n = len(values[k])
        assert _rank_ok(values[k], p50, 0.5, n) and _rank_ok(values[k], p90, 0.9, n)


def _auc(pairs):
    pos = sorted(s for s, l in pairs if l)
    neg = sorted(s for s, l in pairs if not l)
    wins = 0.0
    for s in pos:
        lo, hi = bisect.bisect_left(neg, s), bisect.bisect_right(neg, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_delay_classifier_scores_held_out_year(spark, root, tmp_out):
    df = load(spark, root, "flights")
    out = learn.flight_delay_classifier(df, os.path.join(tmp_out, "model"))
    scored = out.collect()
    expected = df.where("year = 2008 and adelay is not null").count()
    assert len(scored) == expected
    assert all(0.0 <= r["score"] <= 1.0 for r in scored)
    assert _auc([(r["score"], r["label"]) for r in scored]) >= 0.6


def test_client_clusters_cover_every_client(spark, root):
    df = load(spark, root, "tcp_flows")
    got = flows.client_traffic_clusters(df).collect()
    assert {r["ip_c"] for r in got} == {r[0] for r in df.where("ip_c is not null").select("ip_c").distinct().collect()}
    assert len({r["cluster"] for r in got}) > 1
