"""Benchmark search against a plain nested search."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm import decontaminate
from tally.llm.decontaminate import Patterns, benchmark_hits, without_benchmark

DOCS = "doc_id bigint, text string, source string, hits string"
ITEMS = "item_id bigint, text string, doc_id string"


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def by_hand(text, items):
    doc, hit, names = words(text), set(), set()
    for name, body in items:
        item = words(body)
        k = min(10, len(item))
        for i in range(len(item) - k + 1 if k else 0):
            for at in range(len(doc) - k + 1):
                if doc[at : at + k] == item[i : i + k]:
                    hit.update(range(at, at + k))
                    names.add(name)
    return len(doc), hit, names


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("a b c É".split()), max_size=30).map(" ".join), max_size=4),
    st.lists(st.lists(st.sampled_from("a b c É".split()), max_size=40).map("-".join), min_size=1, max_size=4),
)
def test_search_finds_what_a_nested_search_finds(items, docs):
    import pyarrow as pa

    named = [(str(i % 3), t) for i, t in enumerate(items)]
    found = Patterns(named).hits(pa.array(docs)).to_pylist()
    for text, got in zip(docs, found, strict=True):
        n, hit, names = by_hand(text, named)
        assert (got["n_words"], set(got["words"]), set(got["items"])) == (n, hit, names)


def sample(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choices("lorem ipsum dolor sit amet elit sed do".split(), k=60)) for _ in range(6)]
    items = [(1, prose[0], "x"), (2, prose[1][:150], "x"), (2, prose[1][:150], "x"), (3, "Only three words", None), (None, None, None), (4, "", "x")]
    texts = [
        "before, " + prose[0].upper() + " after", prose[1], "has only THREE words!", "only three", "", None,
        prose[2], ("filler " * 50_000) + prose[0][:200],
    ]
    docs = [(i, t, "s", "h") for i, t in enumerate(texts)] + [(1, prose[1], "s", None), (None, prose[0], None, None)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), docs, items


def test_one_row_per_document_with_exact_hits(spark, monkeypatch):
    docs, items, rows, named = sample(spark)
    expected = []
    for doc_id, text, *_ in rows:
        n, hit, names = by_hand(text, [(str(i), t) for i, t, _ in named if t])
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.append((str(doc_id), n, len(hit), len(names), digest, bool(hit)))
    for size in (decontaminate.BLOCK_BYTES, 200):  # one block, then several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = [(str(r[0]), *r[1:]) for r in benchmark_hits(docs, items).collect()]
        assert sorted(got) == sorted(expected)


def test_clean_documents_stay_with_all_columns(spark):
    docs, items, *_ = sample(spark)
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_empty_tables(spark):
    docs, items, *_ = sample(spark)
    assert benchmark_hits(docs.limit(0), items).count() == 0
    assert not any(r.contaminated for r in benchmark_hits(docs, items.limit(0)).collect())
