"""Exact duplicates against a plain grouping and the reference SQL."""

import os
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tally.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates, exact_duplicates_from


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("digits", [64, 1])
def test_groups_are_equal_texts(spark, digits):
    """With one digit most digests clash, so only the texts themselves tell groups apart."""
    rng = random.Random(1)
    texts = ["", None, "a", "A", "É", "é", "ß", "SS", "İ", "i", "Σ", "σ", " a", "x\0", "x", "long Text " * 50_000, "LONG text " * 50_000]
    rows = [(i, rng.choice(texts)) for i in range(300)] + [(i, f"Own {i}") for i in range(300, 400)] + [(i, "hot") for i in range(400, 700)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("digest", F.lit(1)).repartition(7)
    groups = defaultdict(list)
    for i, text in rows:
        groups[lowered(text)].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exact_duplicates(docs, lambda text: F.left(F.sha2(text, 256), F.lit(digits))).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a"), (None, "A"), (5, "b"), (5, "b"), (None, "b"), (None, "c"), (5, "d")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    rows = sorted((r.keep_id or 0, r.group_size, r.doc_id or 0, r.kept) for r in got)
    assert rows == [
        (0, 1, 0, True),
        (0, 2, 0, False), (0, 2, 0, True),
        (5, 1, 5, True),
        (5, 3, 0, False), (5, 3, 5, False), (5, 3, 5, True),
    ]
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS FROM '{root}/documents.parquet'")
        expected = sorted(db.sql(EXACT_DUPLICATES_SQL).fetchall())
    got = exact_duplicates_from(spark, root).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect())) == expected
