"""Repeated stretches inside a text: words that come again and again.

A run is a stretch of words that repeats with a smallest period ("buy now buy now
buy now" has period 2), long enough to count and as long as it can be. Runs are
found with a dictionary of basic factors: for lengths 1, 2, 4, ... every stretch
of that many words gets a name, from the names of its two halves. Stretches with
equal names at most twice their length apart propose a period. Places of one name
that overlap by half or more lie in arithmetic progression, so a whole progression
proposes at once. Each proposal is extended as far as the words repeat, and of
equal stretches the one with the smallest period stays.

Only stretches that occur again keep a name, so ordinary prose costs little after
the first few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrow_text import chunks

MIN_WORDS = 12
HOPS = 3  # two progressions of one name start over half its length apart, so three hops pass twice the length
RUN = "start bigint, length bigint, period bigint"
_RESULT = f"n_words bigint, runs array<struct<{RUN}>>, collapsed string"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys`` and keeps places in order, and where each new key starts in it."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return order, np.concatenate([[True], keys[1:] != keys[:-1]])


def _named(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(places, names)``, by name and place, of the keys that occur more than once."""
    if not len(keys):
        return places, keys
    order, new = _grouped(keys)
    again = ~new | ~np.append(new[1:], True)
    return places[order][again], np.cumsum(new)[again]


def _sought_at(period: np.ndarray, min_words: int) -> np.ndarray:
    """The length at which a period is looked for: the largest power of two that surely recurs in its run."""
    recurs = np.maximum(min_words, 2 * period) - period
    return 1 << (np.frexp(recurs.astype(np.float64))[1].astype(np.int64) - 1)


def _proposals(places: np.ndarray, names: np.ndarray, length: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)``: for every two equal stretches that near, one place from which the words repeat."""
    gap = np.diff(places, prepend=0)
    same = np.concatenate([[False], names[1:] == names[:-1]])
    inner = same & (gap <= length // 2)
    first = np.flatnonzero(~inner)
    last = np.append(first[1:], len(places)) - 1
    step = np.where(last > first, gap[last], length)
    found = [(places[first], np.where(last > first, step, 0))]
    for hop in range(1, HOPS + 1):
        a, b = np.arange(len(first) - hop), np.arange(hop, len(first))
        nearest = places[first[b]] - places[last[a]]
        near = (names[first[a]] == names[first[b]]) & (nearest <= 2 * length)
        a, b, nearest = a[near], b[near], nearest[near]
        by = np.minimum(step[a], step[b])
        farthest = np.minimum(places[last[b]] - places[first[a]], 2 * length)
        count = (farthest - nearest) // by + 1
        which = np.repeat(np.arange(len(a)), count)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        back = np.minimum(nth, (last - first)[a][which])
        found.append((places[last[a]][which] - back * by[which], nearest[which] + nth * by[which]))
    place, period = (np.concatenate(x) for x in zip(*found, strict=True))
    fits = (period > 0) & (_sought_at(np.maximum(period, 1), min_words) == length)
    return place[fits], period[fits]


def _agree(words: np.ndarray, a: int, b: int, end: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on are equal one by one, forwards or backwards, until ``b`` (forwards) or ``a`` reaches ``end``."""
    left, done, size = (end - b if step > 0 else a - end + 1), 0, 64
    while done < left:
        size = min(size, left - done)
        if step > 0:
            differ = words[a + done : a + done + size] != words[b + done : b + done + size]
        else:
            differ = (words[a - done - size + 1 : a - done + 1] != words[b - done - size + 1 : b - done + 1])[::-1]
        at = int(differ.argmax())
        if differ[at]:
            return done + at
        done, size = done + size, size * 4
    return done


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs in ``words``, sorted; texts lie between ``bounds`` and share no run."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[1:][text]
    places, names = _named(np.arange(len(words)), text * (int(words.max(initial=0)) + 1) + words)
    length, found = 1, {}
    while len(places):
        place, period = _proposals(places, names, length, min_words)
        order = np.lexsort((place, period))
        done = (0, 0)  # the end of the last stretch, and its period
        for i, p in zip(place[order].tolist(), period[order].tolist(), strict=True):
            if done[1] == p and i + p < done[0]:
                continue
            low, high = int(bounds[text[i]]), int(ends[i])
            end = i + p + _agree(words, i, i + p, high, 1)
            start = i - _agree(words, i - 1, i + p - 1, low, -1)
            done = end, p
            if end - start >= max(min_words, 2 * p):
                found[start, end] = min(p, found.get((start, end), p))
        name_at = np.zeros(len(words), np.int64)
        name_at[places] = names
        fits = places + 2 * length <= ends[places]
        places, names = places[fits], names[fits]
        second = name_at[places + length]
        both = second > 0
        places, names = places[both], names[both] * (int(name_at.max()) + 1) + second[both]
        by_place = np.argsort(places)
        places, names = _named(places[by_place], names[by_place])
        length *= 2
    return sorted((start, end - start, p) for (start, end), p in found.items())


def _runs_of(texts: pa.Array, min_words: int) -> pa.RecordBatch:
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    text = pc.list_parent_indices(lists).to_numpy()
    real = pc.not_equal(words, "")
    words, text = words.filter(real), text[np.asarray(real)]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), bounds, min_words)
    start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_before, pa.int32()), words.filter(pa.array(kept))), " ")
    fields = [pa.array(x, pa.int64()) for x in (start - bounds[text[start]], length, period)]
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(start, bounds), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN_TYPE))
    )
    return pa.RecordBatch.from_arrays([pa.array(np.diff(bounds), pa.int64()), lists, collapsed], ["n_words", "runs", "collapsed"])


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for each row of ``documents``.

    ``runs`` holds start (a word's number, from 0), length and period of every run
    of at least ``min_words`` words and two periods, by start and period.
    ``collapsed`` is the text with each run cut down to its first period, its words
    joined by blanks. A null or blank text has no runs and collapses to an empty
    one. Other columns are ignored; equal rows give equal results.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in chunks(batch.column("text")):
                found = _runs_of(part, min_words)
                ids = batch.column("doc_id").slice(start, len(part))
                yield pa.RecordBatch.from_arrays([ids, *found.columns], ["doc_id", *found.schema.names])
                start += len(part)

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_RESULT}")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smallest period; without any, its four columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    all_runs = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(all_runs, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
