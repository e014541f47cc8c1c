"""Source mixing: exact targets by a plain loop, taken words near them."""

import re

from tally.llm.mixing import mixed, source_mix

SCHEMA = "doc_id bigint, text string, source string, size string"


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, target, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def sample(spark):
    rows = [(i, "w " * (1 + i % 7 + (i % 6) // 4), ("big", "big", "b", "é", None, "a")[i % 6], "x") for i in range(3000)]
    rows += [(7, None, "b", None), (None, "one  two three\n\x1cfour", "b", None), (1, "", "empty", None), (5, "same", "b", "x"), (5, "same", "b", "x")]
    return spark.createDataFrame(rows, SCHEMA), rows


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_targets_and_taken_words(spark):
    docs, rows = sample(spark)
    got = source_mix(docs).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + size(text)
    assert sorted(r["size"] for r in got) == sorted(size(t) for _, t, _, _ in rows)
    expected = plain_targets(sizes)
    assert {round(r.target, 6) for r in got} == {round(t, 6) for t in expected.values()}
    taken = {}
    for r in got:
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert len(taken) == len(sizes)
    for (_, target), words in taken.items():
        assert abs(words - target) <= 14  # two documents of the largest size
    assert sorted(map(str, source_mix(docs).collect())) == sorted(map(str, got))


def test_mixed_repeats_rows_as_counted(spark):
    docs, _ = sample(spark)
    out = mixed(docs.repartition(3))
    assert out.columns == docs.columns
    assert sum(size(r.text) for r in out.collect()) == sum(r.taken for r in source_mix(docs).collect())


def test_empty_table(spark):
    docs, _ = sample(spark)
    assert source_mix(docs.limit(0)).count() == 0
    assert mixed(docs.limit(0)).count() == 0
