"""Digests against a plain count, and how their likeness follows edits."""

import random

from pyspark.sql import functions as F

from tally.llm.digest import _TABLES, BUCKETS, likeness, text_digest


def plain(text):
    data, counts = (text or "").encode() + b"\0\0", [0] * BUCKETS
    for a, b, c in zip(data, data[1:], data[2:]):
        counts[_TABLES[0][a] ^ _TABLES[1][b] ^ _TABLES[2][c]] += 1
    ordered = sorted(counts)
    edges = [ordered[q * BUCKETS // 4 - 1] for q in (1, 2, 3)]
    quarters = [sum(n > e for e in edges) for n in counts]
    return "".join(f"{a * 4 + b:x}" for a, b in zip(quarters[::2], quarters[1::2]))


def test_digest_and_likeness(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop é", k=rng.randrange(2, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(words[i % 2 :: 2], k=300)) for i in range(20)] + ["", None, "a", "ab", "é" * 200_000]
    pairs = [(t, (t or "")[: len(t or "") * 2 // 3] + "".join(rng.choices("xyz ", k=len(t or "") // 3)), texts[i - 1]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(pairs, "a string, b string, c string").select("a", *[text_digest(c).alias("d" + c) for c in "abc"])
    got = df.select("a", "da", likeness("da", "db").alias("edit"), likeness("da", "dc").alias("other"), likeness("da", "da").alias("same"), likeness("da", F.lit(None).cast("string")).alias("none")).collect()
    for r in got:
        assert r.da[:-2] == plain(r.a) and r.same == 1 and r.none is None and 0 <= r.edit <= 1
    assert all(r.edit > r.other + 0.1 for r in got[:20])
    assert df.limit(0).count() == 0
