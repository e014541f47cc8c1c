"""Examples against a plain regular expression, and the way back to the text."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm.fill_in_middle import BLOCK, UnitTree, fill_in_middle, restored


def plain_example(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_cut_of_long_texts():
    rng = random.Random(1)
    for size in [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 7 * BLOCK, 8 * BLOCK, 9 * BLOCK + 5]:
        text = "".join(rng.choices(["\n", "a", "é", "語", "x" * 3000], [2, 8, 8, 4, 0.02], k=size))[:size]
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        tree, done = UnitTree(np.frombuffer(text.encode(), np.uint8)), ""
        assert tree.units == len(units) and tree.chars == len(text)
        for k in range(0, len(units) + 1):
            assert tree.cut(k) == (len(done.encode()), len(done))
            done += units[k] if k < len(units) else ""


def test_examples_and_way_back(spark):
    rng = random.Random(2)
    parts = ["\n", "\n\n", "a b", "é", "<", "<P", "P>", "S>\n", "<M", "\r\n", "語\n", ">"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    texts += [None, "", "\n", "x", "has <P> mark\n" * 3, "long line\n" * 200_000, "y" * 1_000_000]
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string").repartition(3)
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    found = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in got), key=str)
    assert found == sorted(((i, *plain_example(i, t), t or "") for i, t, _ in rows), key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_rates_and_marks(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a\\nb\\nc' AS text")
    marks = ("[pre]", "[suf]", "[mid]")
    got = fill_in_middle(docs, rate=50, spm_rate=0, marks=marks).withColumn("back", restored(F.col("output"), F.col("form"), marks))
    rows = got.collect()
    assert {r.form for r in rows} == {"plain", "psm"} and all(r.back == "a\nb\nc" for r in rows)
    assert 900 < sum(r.form == "psm" for r in rows) < 1100
    with pytest.raises(ValueError):
        fill_in_middle(docs, marks=("<P>", "<P><", "<M>"))
