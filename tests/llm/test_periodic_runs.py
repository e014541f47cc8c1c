"""Runs against a search of every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from tally.llm.periodic_runs import find_runs, periodic_runs, run_report


def plain_runs(words, min_words=12):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def tricky(rng):
    """Few letters, squares inside squares, and stretches that nearly repeat."""
    kind, letters = rng.randrange(5), "ab" if rng.random() < 0.5 else "abcd"
    if kind == 0:
        return rng.choices(letters, k=rng.randrange(120))
    if kind == 1:
        a, b = "a", "ab"
        for _ in range(rng.randrange(3, 9)):
            a, b = b, b + a
        return list(b[: rng.randrange(1, 150)])
    out = []
    while len(out) < rng.randrange(1, 160):
        root = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 7, 11, 13, 20]))
        out += (root * rng.randrange(1, 6))[: rng.randrange(1, 90)]
        if kind == 3 and rng.random() < 0.5:
            out += out[::-1][: rng.randrange(1, 40)]
        if kind == 4:
            out[rng.randrange(len(out))] = rng.choice(letters)
    return out


@pytest.mark.parametrize("min_words", [1, 5, 12, 20])
def test_all_runs_of_difficult_words(min_words):
    rng = random.Random(min_words)
    for _ in range(60):
        texts = [tricky(rng) for _ in range(20)]
        bounds = np.cumsum([0] + [len(t) for t in texts])
        words = np.array([ord(w) - 97 for t in texts for w in t], np.int64)
        expected = [(a + int(b), n, p) for t, b in zip(texts, bounds) for a, n, p in plain_runs(t, min_words)]
        assert find_runs(words, bounds, min_words) == expected, texts


def test_documents(spark):
    rng = random.Random(1)
    texts = [" ".join(tricky(rng)) for _ in range(300)] + [None, "", " \n", "é x " * 20, "a\tb\x0bc\x0c" * 9, "la " * 300_000, "x y " * 6, "x y " * 6]
    rows = [(i if i != 7 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(got) == len(report) == len(rows)
    for i, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, len(words), 1)] if len(words) > 10_000 else plain_runs(words)
        kept = [w for j, w in enumerate(words) if not any(a + p <= j < a + n for a, n, p in runs)]
        assert got[i].runs == runs and got[i].n_words == len(words) and got[i].collapsed == " ".join(kept)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        found = report[i]
        assert (found.start, found.length, found.period) == (best or (None,) * 3) and found.n_runs == len(runs)
        assert found.exponent_milli == (best and 1000 * best[1] // best[2])
        assert found.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{p}\n" for a, n, p in runs).encode()).hexdigest()
        assert found.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
