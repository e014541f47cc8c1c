"""SimHash fingerprints and links against brute force."""

import random
import re

import numpy as np
import xxhash

from tally.llm import simhash
from tally.llm.simhash import allocate, code_components, first_of_each, group_bits, near_duplicates
from tests.test_components import by_hand

SCHEMA = "doc_id bigint, text string, code string, component string"


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def signed(code):
    return code - (1 << 64) if code >> 63 else code


def links(codes):
    codes = sorted(set(codes))
    return [(a, b) for i, a in enumerate(codes) for b in codes[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]


def sample():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["Éa", "B\x1cc"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(60)]
    texts += [t + " one more end" for t in texts[:30]] + texts[:5] + [texts[0].upper(), "", None, " \n", "a", "a b"]
    return list(enumerate(texts)) + [(3, texts[3]), (None, "no id here"), (None, texts[9]), (-4, texts[7] + "  ")]


def test_documents_against_brute_force(spark):
    rows = sample()
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    codes = [plain_fingerprint(t) for _, t in rows]
    component = by_hand(links(codes))
    smallest = {}
    for (i, _), code in zip(rows, codes, strict=True):
        c = component.get(code, code)
        if i is not None:
            smallest[c] = min(i, smallest.get(c, i))
    expected = [(i, f"{c:016x}", smallest.get(component.get(c, c))) for (i, _), c in zip(rows, codes, strict=True)]
    got = [tuple(r) for r in near_duplicates(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    kept = first_of_each(docs)
    assert kept.columns == docs.columns
    groups = {component.get(c, c) for c in codes}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(smallest.get(c)) for c in groups)


def test_every_plan_finds_the_same_links(spark, monkeypatch):
    rng = random.Random(4)
    codes = [rng.getrandbits(64) for _ in range(300)]
    codes += [c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in codes for _ in range(2)]
    codes += [codes[0] ^ (1 << i) for i in range(64)]
    df = spark.createDataFrame([(signed(c),) for c in set(codes)], "code bigint")
    expected = by_hand([(signed(a), signed(b)) for a, b in links(codes)])
    every = list(range(64))
    plans = [
        None, [(every[:21], 0), (every[21:42], 0), (every[42:], 0)], [(every[:32], 1), (every[32:], 0)], [(every[::2], 0), (every[1::2], 1)],
    ]
    for plan in plans:
        if plan:
            monkeypatch.setattr(simhash, "plan_search", lambda _, p=plan: p)
        for crowded in (1, 10_000) if plan else (128,):
            monkeypatch.setattr(simhash.near_links, "__defaults__", (crowded,))
            assert {r.code: r.component for r in code_components(df).collect()} == expected


def test_thresholds_sum_as_the_pigeonhole_needs():
    bits = np.random.default_rng(0).integers(0, 2, (5000, 64)).astype(float)
    bits[:, 40] = bits[:, 3]
    both = bits.T @ bits
    for parts in range(1, 5):
        groups = group_bits(5000, both, parts)
        assert sorted(sum(groups, [])) == list(range(64))
        assert any({3, 40} <= set(g) for g in groups)
        for n in (100, 10**6, 10**10):
            assert sum(allocate(n, both * n / 5000, groups)[1]) == 2 - parts + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0 and first_of_each(docs).count() == 0
