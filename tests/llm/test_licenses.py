"""Licence scan: exact places by a plain search, notices with edits."""

import random
import re
from itertools import accumulate

from tally.llm.licenses import NOTICES, PHRASES, license_scan

SCHEMA = "doc_id bigint, text string, spans string, key string"
GRANT = NOTICES[0][1]


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def by_hand(text):
    own, places, labels = words(text), [], set()
    for label, phrase, _ in PHRASES:
        p = phrase.split()
        hits = [i for i in range(len(own)) if own[i : i + len(p)] == p]
        places += hits
        labels |= {label} if hits else set()
    return len(own), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_scan(spark):
    rng = random.Random(0)
    bits = [p for _, p, _ in PHRASES] + ["CC BY-NC 4.0.", "Under the MIT License", "under the", "mit", "license", "cc by", "nc", "é", "x y z"]
    texts = [" ".join(rng.choices(bits, k=rng.randrange(1, 60))) for _ in range(80)]
    texts += ["cc by nc " * 400, "", None, "cc by", "cc by nc", "plain words only " * 9, "a " * 200_000 + "under the mit license"]
    edited = "Notice: " + GRANT.replace("free of charge", "free of any charge").replace("a copy of ", "") + " end"
    texts += [edited, " ".join(GRANT.split()[:8])]
    rows = [(i, t, "s", None) for i, t in enumerate(texts)] + [(0, texts[0], None, None)] * 3 + [(None, texts[1], None, None)]
    got = license_scan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str((r[0], *r[1:6])) for r in got) == sorted(str((i, *by_hand(t))) for i, t, *_ in rows)
    for r in got:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score > 0) == (r.labels != "") and (r.score == 1 or not r.n_base)
    by_id = {r.doc_id: r for r in got}
    assert by_id[len(texts) - 2].labels == "mit" and by_id[len(texts) - 1].labels == ""
    assert license_scan(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_and_added_words(spark):
    """Notices with words added or left out, alone and with copies, by a plain search for the best stretch."""
    rng = random.Random(2)
    texts = ["licensed under the new gnu general x public license version"]
    for _ in range(60):
        label, notice, _ = rng.choice(NOTICES)
        own = notice.split()
        for _ in range(rng.randrange(0, 6)):
            at = rng.randrange(len(own))
            own[at : at + 1] = rng.choice([[], ["added", own[at]], ["changed"]])
        texts.append(" ".join(["before"] * rng.randrange(5) + own + ["after"] * 5))

    def shared(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = list(accumulate(range(1, len(b) + 1), lambda left, j: max(left, row[j], (row[j - 1] + 1) if x == b[j - 1] else 0), initial=0))
        return row[-1]

    def labels(text):
        own, found = text.split(), set()
        for label, notice, _ in NOTICES:
            n = notice.split()
            stretches = {(i, j) for i in range(len(own)) for j in range(i + len(n) * 4 // 5, min(len(own), i + len(n) * 5 // 4) + 1)}
            if any((m := shared(n, own[i:j])) / (len(n) + j - i - m) >= 0.8 for i, j in stretches if own[i] in n and own[j - 1] in n):
                found.add(label)
        return ",".join(sorted(found))

    rows = [(copy * 1000 + i, t, None, None) for i, t in enumerate(texts) for copy in range([1, 2, 50][i % 3])]
    got = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(texts):
        assert got[i].labels == labels(text), text
        assert all(got[c * 1000 + i][1:] == got[i][1:] for c in range([1, 2, 50][i % 3]))
    assert got[0].labels == "gpl" and got[0].score == 0.8
