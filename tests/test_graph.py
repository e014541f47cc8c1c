import random
from collections import defaultdict

import numpy as np
import pytest

from tally.plans import graph
from tally.sources.edges import token_pairs
from tests.conftest import lines_df, rows

EDGE_SCHEMA = "id bigint, fr bigint"

# A made-up graph: NULL ends, a repeated edge, a self-loop, a two-cycle, a diamond,
# and users with exactly three and four followers.
ODD_EDGES = [
    (1, 2), (1, 2), (1, 3), (2, 1), (None, 4), (5, None), (6, 6),
    (10, 11), (10, 12), (10, 13),
    (20, 21), (20, 22), (20, 23), (20, 24),
    (30, 31), (30, 32), (31, 33), (32, 33),
]


def edges_df(spark, edges):
    return spark.createDataFrame(edges, EDGE_SCHEMA)


def random_edges(seed, n_nodes=40, n_edges=160):
    rnd = random.Random(seed)
    out = []
    for _ in range(n_edges):
        a, b = rnd.randrange(n_nodes), rnd.randrange(n_nodes)
        if rnd.random() < 0.3:
            a = 7
        out.append((a, b))
    out += [(None, 1), (2, None), (3, 3), out[0], out[1]]
    return out


def test_follower_counts_small_example(spark):
    df = edges_df(spark, [(1, 2), (1, 2), (1, 3), (2, 1), (None, 4)])
    assert rows(graph.follower_counts(df)) == [(None, 1), (1, 3), (2, 1)]


def test_following_counts_small_example(spark):
    df = edges_df(spark, [(1, 2), (1, 2), (3, 2), (None, 4)])
    assert rows(graph.following_counts(df)) == [(2, 3), (4, 0)]


def test_outliers_strictly_greater(spark):
    got = rows(graph.follower_outliers(edges_df(spark, ODD_EDGES)))
    assert got == [(20, 4)]


def test_follower_count_lines_null_id(spark):
    got = rows(graph.follower_counts_lines(edges_df(spark, [(None, 1), (3, 1)])))
    assert got == [("\t1",), ("3\t1",)]


def brute_two_hop(edges):
    e = [(a, b) for a, b in edges if b is not None]
    return [(a, c) for a, b in e for b2, c in e if b is not None and b == b2]


def test_two_hop_paths_multiset(spark):
    got = rows(graph.two_hop_paths(edges_df(spark, ODD_EDGES)))
    want = sorted((a, c) for a, b in ODD_EDGES for b2, c in ODD_EDGES if b is not None and b == b2)
    assert got == want


def test_two_hop_reach_matches_brute_force(spark):
    for seed in (1, 2):
        edges = random_edges(seed)
        got = rows(graph.two_hop_reach(edges_df(spark, edges)))
        want = sorted({(a, c) for a, c in brute_two_hop(edges) if a is not None and a != c})
        assert got == want
        sizes = defaultdict(int)
        for a, _ in want:
            sizes[a] += 1
        assert rows(graph.two_hop_reach_size(edges_df(spark, edges))) == sorted(sizes.items())


def test_approx_two_hop_reach_size_close(spark):
    edges = random_edges(3, n_nodes=200, n_edges=3000)
    exact = dict(rows(graph.two_hop_reach_size(edges_df(spark, edges))))
    got = dict(rows(graph.approx_two_hop_reach_size(edges_df(spark, edges))))
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_clean_edges_and_mutual(spark):
    df = edges_df(spark, ODD_EDGES + [(3, 1), (33, 31)])
    clean = rows(graph.clean_edges(df))
    assert (1, 2) in clean and clean.count((1, 2)) == 1 and (6, 6) not in clean
    assert rows(graph.mutual_follows(df)) == [(1, 2), (1, 3), (31, 33)]


def test_degree_histogram_and_top(spark):
    df = edges_df(spark, ODD_EDGES)
    hist = dict(rows(graph.follower_degree_histogram(df)))
    assert hist == {1: 4, 2: 1, 3: 2, 4: 1}
    top = rows(graph.top_followed_users(df, n=3))
    assert top == [(1, 20, 4), (2, 1, 3), (3, 10, 3)]


def brute_recommendations(edges, k=10):
    e = {(a, b) for a, b in edges if a is not None and b is not None and a != b}
    follows = defaultdict(set)
    for i, f in e:
        follows[f].add(i)
    out = []
    for u in list(follows):
        common = defaultdict(int)
        for v in follows[u]:
            for c in follows.get(v, ()):
                if c != u and c not in follows[u]:
                    common[c] += 1
        ranked = sorted(common.items(), key=lambda t: (-t[1], t[0]))[:k]
        out += [(u, r + 1, c, n) for r, (c, n) in enumerate(ranked)]
    return sorted(out)


def test_recommendations_match_brute_force(spark):
    edges = random_edges(5, n_nodes=30, n_edges=200)
    got = rows(graph.follow_recommendations(edges_df(spark, edges), k=3))
    assert got == brute_recommendations(edges, k=3)


def brute_triangles(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            adj[a].add(b)
            adj[b].add(a)
    nodes = sorted(adj)
    return sum(
        1 for i in nodes for j in adj[i] if j > i for k in adj[j] if k > j and k in adj[i]
    )


def test_triangles_match_brute_force(spark):
    for seed in (1, 4):
        edges = random_edges(seed)
        got = graph.follow_triangles(edges_df(spark, edges)).first()["triangles"]
        assert got == brute_triangles(edges)


def brute_pagerank(edges, d=0.85):
    e = {(b, a) for a, b in edges if a is not None and b is not None and a != b}
    nodes = sorted({x for p in e for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(int)
    for s, _ in e:
        out[s] += 1
    m = np.zeros((n, n))
    for s, t in e:
        m[idx[t], idx[s]] = 1.0 / out[s]
    for v in nodes:
        if out[v] == 0:
            m[:, idx[v]] = 1.0 / n
    a = np.eye(n) - d * m
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_linear_solve(spark):
    edges = random_edges(6) + [(100, 101)]
    got = dict(rows(graph.follower_pagerank(edges_df(spark, edges))))
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    for v, r in want.items():
        assert got[v] == pytest.approx(r, rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_components(spark):
    edges = [(1, 2), (3, 2), (5, 6), (9, 9), (None, 4), (4, None), (8, 7), (7, 6)]
    got = rows(graph.follower_components(edges_df(spark, edges)))
    assert got == [(1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (7, 5), (8, 5), (9, 9)]


def test_distance_to_user(spark):
    edges = [(7, 1), (1, 2), (2, 3), (7, 3), (3, 4), (5, 6), (7, 7), (1, 7), (None, 9)]
    got = rows(graph.follow_distance_to_user(edges_df(spark, edges), target=7))
    assert got == [(1, 1), (2, 2), (3, 1), (4, 2)]


def test_approx_distinct_followers(spark):
    edges = [(1, i) for i in range(500)] * 2 + [(2, 2), (2, 3), (None, 1), (3, None)]
    got = dict(rows(graph.approx_distinct_followers(edges_df(spark, edges))))
    assert set(got) == {1, 2}
    assert got[1] == pytest.approx(500, rel=0.05)
    assert got[2] == pytest.approx(2, rel=0.05)


def test_token_pairs_keep_text_and_drop_odd_token(spark):
    df = lines_df(spark, ["007 7 1 2 9", "  \t", "", " 3\t4 "], with_ids=True)
    got = rows(token_pairs(df))
    assert got == [(0, 0, "007", "7"), (0, 1, "1", "2"), (3, 0, "3", "4")]


@pytest.fixture
def odd_edges(spark, data_root):
    import os

    path = os.path.join(data_root, "odd", "follows.parquet")
    if not os.path.exists(path):
        pytest.skip("no odd tables")
    df = spark.read.parquet(path)
    return df, [(r[0], r[1]) for r in df.collect()]


def test_components_on_odd_table_match_union_find(spark, odd_edges):
    df, edges = odd_edges
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    want = sorted((v, min(vs)) for vs in members.values() for v in vs)
    assert rows(graph.follower_components(df)) == want


def test_distance_on_odd_table_matches_bfs(spark, odd_edges):
    df, edges = odd_edges
    followers = defaultdict(set)
    for i, f in edges:
        if i is not None and f is not None and i != f:
            followers[i].add(f)
    dist, frontier = {7: 0}, [7]
    while frontier:
        nxt = []
        for u in frontier:
            for f in followers.get(u, ()):
                if f not in dist:
                    dist[f] = dist[u] + 1
                    nxt.append(f)
        frontier = nxt
    want = sorted((u, h) for u, h in dist.items() if u != 7)
    assert rows(graph.follow_distance_to_user(df)) == want


def test_pagerank_on_odd_table_matches_linear_solve(spark, odd_edges):
    df, edges = odd_edges
    want = brute_pagerank(edges)
    got = dict(rows(graph.follower_pagerank(df)))
    assert set(got) == set(want)
    worst = max(abs(got[v] - r) / r for v, r in want.items())
    assert worst <= 1e-4


def test_iterative_jobs_split_hot_users_without_changing_results(spark):
    # Made-up graph: user 7 is followed by most users and follows some back.
    edges = [(7, i) for i in range(8, 80)] + [(i, 7) for i in range(8, 20)] + random_edges(9)
    df = edges_df(spark, edges)
    assert rows(graph.follow_distance_to_user(df, rows_per_slice=5)) == rows(
        graph.follow_distance_to_user(df)
    )
    sliced_ranks = dict(rows(graph.follower_pagerank(df, rows_per_slice=5)))
    want = brute_pagerank(edges)
    assert all(abs(sliced_ranks[v] - r) <= 1e-4 * r for v, r in want.items())


def test_follower_reciprocity(spark):
    df = edges_df(spark, [(1, 2), (1, 2), (2, 1), (1, 3), (3, 3), (None, 1), (4, 1)])
    got = rows(graph.follower_reciprocity(df))
    assert got == [(1, 2, 1, 0.5), (2, 1, 1, 1.0), (4, 1, 0, 0.0)]
