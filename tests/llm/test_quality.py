"""The quality discriminant: density by its formula, held-out accuracy, odd rows."""

import os

import numpy as np

from tally.llm import quality
from tally.llm.quality import keep_good, quality_scores, solve


def test_score_is_the_ratio_of_two_normal_densities():
    rng = np.random.default_rng(1)
    d = len(quality.FEATURES)
    x = {0: rng.normal(size=(400, d)) * 2 + 1, 1: rng.normal(size=(600, d))}
    model = solve({c: (float(len(v)), v.sum(axis=0), v.T @ v) for c, v in x.items()}, shrink=0.0, ridge=0.0)
    probe = rng.normal(size=(50, d))
    log = []
    for c in (0, 1):
        cov = np.cov(x[c].T, bias=True) + 1e-6 * np.eye(d)
        gap = probe - x[c].mean(axis=0)
        mahalanobis = np.einsum("ij,jk,ik->i", gap, np.linalg.inv(cov), gap)
        log.append(np.log((len(x[c]) + 1) / 1002) - 0.5 * mahalanobis - 0.5 * np.linalg.slogdet(cov)[1])
    assert np.allclose(model.score(probe), 1 / (1 + np.exp(log[0] - log[1])), atol=1e-8)


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    scores = quality.quality_scores_from(spark, root)
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 40
    assert sum(r.predicted == r.quality for r in rows) / len(rows) >= 0.95


def test_odd_rows(spark):
    # Made-up texts: plain prose and shouted junk.
    good = [(i, f"The small river ran past house {i} and on to the sea.", 1) for i in range(60)]
    bad = [(100 + i, f"BUY!!! NOW!!! {i} $$$ " * 9, 0) for i in range(60)]
    docs = [(i, t, "s", "x") for i, t, _ in good + bad] + [(None, None, None, None), (1, "", None, None), (2, "é" * 300_000, "s", "x")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, source string, label string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad] + [(None, 1), (3, None), (4, 7), (5, 1)], "doc_id bigint, quality int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == 123 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == (r.doc_id < 100) for r in got[:120])
    assert quality_scores(docs.limit(0), labels).count() == 0
    assert {r.predicted for r in quality_scores(docs, labels.limit(0)).collect()} == {1}


def test_filter_keeps_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    kept = keep_good(docs, spark.read.parquet(os.path.join(root, "labels.parquet")))
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
