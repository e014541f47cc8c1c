"""Licence notices in documents, by diagonal voting.

Every run of ``K`` words of a document is hashed and joined with the places of
equal runs in a set of notice templates. A match votes for its diagonal, the
offset between the two places: a copied notice puts its votes on one diagonal, a
notice with words added or left out on a few neighbouring ones, which are merged.
The spans found so are then compared with the template word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.arrow_text import alnum_words, chunks, utf8
from tally.operators.lineage import cut
from tally.sources.tables import load

K = 3
DRIFT = 3  # words by which neighbouring diagonals may differ to count as one span
COVERAGE = 0.8  # words that notice and span share in order, of those that either holds

# (label, words, exact): an exact phrase counts at every place where its words stand together.
PHRASES = (
    ("mit", "under the mit license", True),
    ("apache-2", "apache license version 2", True),
    ("cc-by-nc", "cc by nc", True),
)
# Opening words of well-known notices, which count when most of their words are there.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", False),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", False),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", False),
    ("gpl", "licensed under the gnu general public license version", False),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", False),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial", False),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", False),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", False),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", False),
    ("unlicense", "this is free and unencumbered software released into the public domain", False),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely", False),
)
TEMPLATES = PHRASES + NOTICES

FOUND = T.StructType([
    T.StructField("places", T.ArrayType(T.IntegerType())),
    T.StructField("base", T.ArrayType(T.StringType())),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("score", T.DoubleType()),
])


def _gram_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each run of ``K`` words."""
    if len(words) < K:
        return np.zeros(0, np.int64)
    single = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    out = np.zeros(len(words) - K + 1, np.uint64)
    for i in range(K):
        out = (out ^ single[i : len(words) - K + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def _word_hash(word: bytes) -> int:
    """The word's bytes as a number, modulo a prime: equal in every process."""
    return int.from_bytes(word, "little") % 0xFFFFFFFFFFFFFFC5


@F.arrow_udf(T.ArrayType(T.LongType()))
def gram_hashes(texts: pa.Array) -> pa.Array:
    """The hashes of all runs of ``K`` words of each text, in order."""
    parts = []
    for part in chunks(texts):
        offsets, data = utf8(part)
        data, ends = data.tobytes(), offsets.tolist()
        found = [_gram_hashes(alnum_words(data[a:b])) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        starts = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(found))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


@dataclass(frozen=True)
class _Template:
    label: str
    words: list[bytes]
    exact: bool

    def votes_needed(self) -> int:
        """The fewest runs that an accepted span can share with the template.

        A missing word breaks ``K`` runs and an added one fewer, so the most are broken
        when all words that ``COVERAGE`` allows to differ are missing ones.
        """
        broken = 0 if self.exact else int(K * (1 - COVERAGE) * len(self.words))
        return max(1, len(self.words) - K + 1 - broken)


def _templates(templates: Sequence[tuple[str, str, bool]]) -> list[_Template]:
    out = [_Template(label, alnum_words(text.encode()), exact) for label, text, exact in templates]
    if any(len(t.words) < K for t in out):
        raise ValueError(f"a template needs {K} words at least")
    return out


KEY = ("key", "check")


def _keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with two columns that stand for the text: 96 bits of hashes and its length."""
    check = F.shiftleft(F.hash("text").cast("bigint"), 32) + F.octet_length("text")
    return documents.withColumns({"key": F.xxhash64("text"), "check": check})


def spans(texts: DataFrame, templates: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """``(key, check, spans)``: the candidate spans ``(template, low, high)`` of each text of ``texts``.

    ``low`` and ``high`` are the first and last diagonal of a span: the word of the
    text at which the template would begin. Texts without a match have no row, equal texts one.
    """
    places = [
        (int(h), i, at) for i, t in enumerate(_templates(templates)) for at, h in enumerate(_gram_hashes(t.words).tolist())
    ]
    known = texts.sparkSession.createDataFrame(places, "hash bigint, template int, at int")
    # As many rows as the templates have words: every task can hold them.
    known = F.broadcast(known)
    grams = texts.select(*KEY, F.posexplode(gram_hashes("text")).alias("pos", "hash"))
    # A text votes once, however many copies of it there are.
    matches = grams.join(known, "hash").select(*KEY, "template", "pos", (F.col("pos") - F.col("at")).alias("diagonal")).distinct()
    votes = matches.groupBy(*KEY, "template", "diagonal").agg(F.count(F.lit(1)).alias("votes"))
    line = Window.partitionBy(*KEY, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(line) > DRIFT
    merged = (
        votes.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(line))
        .groupBy(*KEY, "template", "span")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
    )
    needed = F.element_at(F.array(*[F.lit(t.votes_needed()) for t in _templates(templates)]), F.col("template") + 1)
    return merged.where(F.col("votes") >= needed).groupBy(*KEY).agg(F.collect_list(F.struct("template", "low", "high")).alias("spans"))


def _verifier(templates: list[_Template]):
    def check(words: list[bytes], found: list[dict]) -> tuple:
        places, base, labels, score = [], set(), set(), 0.0
        for span in found:
            t = templates[span["template"]]
            n = len(t.words)
            if t.exact:
                own = [i for i in range(max(span["low"], 0), span["high"] + 1) if words[i : i + n] == t.words]
                places += own
                if own:
                    base.add(t.label)
                    score = 1.0
                continue
            slack = int(n / COVERAGE) - n  # added words may lie beyond the last run that voted
            window = words[max(span["low"] - slack, 0) : span["high"] + n + slack]
            blocks = SequenceMatcher(None, t.words, window, autojunk=False).get_matching_blocks()[:-1]
            shared = sum(b.size for b in blocks)
            added = blocks[-1].b + blocks[-1].size - blocks[0].b - shared
            share = shared / (n + added)
            if share >= COVERAGE:
                labels.add(t.label)
                score = max(score, share)
        return places, sorted(base), sorted(base | labels), score

    @F.arrow_udf(FOUND)
    def verify(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, candidates, strict=True):
            found = found.as_py()
            words = alnum_words(text.as_py().encode()) if found and text.is_valid else []
            out.append(dict(zip(FOUND.names, check(words, found or []), strict=True)))
        kinds = [pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
        return pa.array(out, pa.struct(list(zip(FOUND.names, kinds, strict=True))))

    return verify


def license_scan(documents: DataFrame, templates: Sequence[tuple[str, str, bool]] = TEMPLATES) -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` per document row.

    ``n_base`` counts the places of exact phrases, ``first_word`` and ``last_word``
    are the smallest and largest. ``labels`` also holds those of notices that are
    there for the most part; ``score`` is the largest part of a template found, added words counted
    against it. Copies of a text get equal rows.
    A null or empty text has no words, no labels and score 0.
    """
    texts = _keyed(documents.select("doc_id", "text"))
    # Written first, so that Spark can split the join if one text is repeated very often.
    found = cut(spans(texts, templates))
    checked = texts.join(found, [*KEY], "left").withColumn("f", _verifier(_templates(templates))("text", "spans"))
    words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    return checked.select(
        "doc_id",
        F.coalesce(words, F.lit(0)).cast("bigint").alias("n_words"),
        F.size("f.places").cast("bigint").alias("n_base"),
        F.array_min("f.places").cast("bigint").alias("first_word"),
        F.array_max("f.places").cast("bigint").alias("last_word"),
        F.array_join("f.base", ",").alias("base_labels"),
        F.array_join("f.labels", ",").alias("labels"),
        F.col("f.score").alias("score"),
    )


def license_scan_from(spark: SparkSession, root: str) -> DataFrame:
    return license_scan(load(spark, root, "documents"))
