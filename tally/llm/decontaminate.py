"""Find benchmark passages in documents by a Wu-Manber search over words.

Every run of ten words of a benchmark item is a test string. Two tables guide
the search. The shift table says, for the two words under the end of the window,
how far the window may move without skipping a test string, so most words are
never looked at. Where the shift is zero, the test strings with these last two
words form a bucket; the candidate's window hash selects strings in it and a word
by word comparison confirms them.

The search runs over the words of a batch of documents at once, with thousands of
windows that move side by side. Benchmarks are dealt into blocks of bounded size,
each searched against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.arrow_text import alnum_words, chunks, utf8
from tally.llm.names import unused
from tally.operators.lineage import cut
from tally.sources.tables import load

WINDOW = 10
BLOCK_BYTES = 8 << 20  # benchmark text that one task holds at a time; its tables take about 35 times that
LANES = 4096
_TABLE_BITS = 18
_MIX = np.uint64(0x9E3779B97F4A7C15)

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("words", T.ArrayType(T.IntegerType())),  # positions of the words that were hit
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _pair_slot(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Slot of two neighbouring words in the shift table."""
    mixed = (first.astype(np.uint64) * np.uint64(0x100000001B3) + last.astype(np.uint64)) * _MIX
    return (mixed >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _window_hash(windows: np.ndarray) -> np.ndarray:
    """A hash of each row, led by the slot of its last two words: a bucket is a run of hashes."""
    h = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        h = (h ^ column.astype(np.uint64)) * _MIX
        h ^= h >> np.uint64(29)
    before = windows[:, -2] if windows.shape[1] > 1 else np.zeros(len(windows), np.int32)
    slot = _pair_slot(before, windows[:, -1]).astype(np.uint64)
    return (slot << np.uint64(64 - _TABLE_BITS)) | (h >> np.uint64(_TABLE_BITS))


@dataclass
class _Strings:
    """The distinct test strings of one length with their tables."""

    strings: np.ndarray  # one row of word numbers per string, sorted by hash
    hashes: np.ndarray
    shift: np.ndarray
    owner_start: np.ndarray  # items of string i: owners[owner_start[i]:owner_start[i + 1]]
    owners: np.ndarray

    @classmethod
    def build(cls, windows: np.ndarray, items: np.ndarray) -> _Strings:
        strings, which = np.unique(windows, axis=0, return_inverse=True)
        hashes = _window_hash(strings)
        order = np.argsort(hashes, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.stack([place[which.ravel()], items], axis=1), axis=0)
        length = windows.shape[1]
        shift = np.full(1 << _TABLE_BITS, max(length - 1, 1), np.int32)
        if length == 1:
            shift[_pair_slot(np.zeros(len(strings), np.int32), strings[:, 0])] = 0
        for end in range(1, length):
            np.minimum.at(shift, _pair_slot(strings[:, end - 1], strings[:, end]), length - 1 - end)
        return cls(strings[order], hashes[order], shift, np.searchsorted(pairs[:, 0], np.arange(len(order) + 1)), pairs[:, 1])

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(start, string)`` of every occurrence in ``text``, an array of word numbers."""
        length = self.strings.shape[1]
        ends = np.linspace(length - 1, len(text), LANES + 1).astype(np.int64) if len(text) >= length else np.zeros(1, np.int64)
        at, stop = ends[:-1], ends[1:]
        found = []
        while len(at):
            at, stop = at[at < stop], stop[at < stop]
            slot = _pair_slot(text[at - 1] if length > 1 else np.zeros(len(at), np.int32), text[at])
            step = self.shift[slot]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
        ends = np.concatenate(found) if found else np.zeros(0, np.int64)
        starts = ends - (length - 1)
        return self._confirm(text, starts)

    def _confirm(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.strings.shape[1]
        windows = text[starts[:, None] + np.arange(length)]
        hashes = _window_hash(windows)
        i = np.searchsorted(self.hashes, hashes)
        out_start, out_string = [], []
        while len(i):  # strings of equal hash stand together; there is hardly ever a second
            live = i < len(self.hashes)
            live[live] = self.hashes[i[live]] == hashes[live]
            i, starts, windows, hashes = i[live], starts[live], windows[live], hashes[live]
            same = (self.strings[i] == windows).all(axis=1)
            out_start.append(starts[same])
            out_string.append(i[same])
            i = i + 1
        return (np.concatenate(out_start), np.concatenate(out_string)) if out_start else (np.zeros(0, np.int64),) * 2


class Patterns:
    """The search tables of one block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        self.names = np.array(sorted({name for name, _ in items}), dtype=object)
        number = {name: i for i, name in enumerate(self.names)}
        by_length: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
        for name, text in items:
            words = alnum_words(text.encode())
            if not words:
                continue
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int32)
            windows = np.lib.stride_tricks.sliding_window_view(ids, min(WINDOW, len(ids)))
            rows, owners = by_length.setdefault(windows.shape[1], ([], []))
            rows.append(windows)
            owners.append(np.full(len(windows), number[name]))
        self.strings = [_Strings.build(np.concatenate(w), np.concatenate(o)) for w, o in by_length.values()]

    def hits(self, texts: pa.Array) -> pa.StructArray:
        """``HITS`` of each text."""
        offsets, data = utf8(texts)
        data = data.tobytes()
        flat: list[bytes] = []
        first = np.zeros(len(texts) + 1, np.int64)
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            flat += alnum_words(data[a:b])
            flat.append(b"")  # ends a document: no test string holds this word
            first[i + 1] = len(flat)
        number = self.numbers.get
        text = np.fromiter((number(w, 0) for w in flat), np.int32, len(flat))
        edges = np.zeros(len(flat) + 1, np.int32)
        docs, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for strings in self.strings:
            start, which = strings.search(text)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + strings.strings.shape[1], -1)
            doc = np.searchsorted(first, start, "right") - 1
            n = strings.owner_start[which + 1] - strings.owner_start[which]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            docs.append(np.repeat(doc, n))
            items.append(strings.owners[np.repeat(strings.owner_start[which], n) + within])
        pairs = np.unique(np.stack([np.concatenate(docs), np.concatenate(items)], axis=1), axis=0)
        hit = np.flatnonzero(np.cumsum(edges[:-1]))
        doc = np.searchsorted(first, hit, "right") - 1
        every = np.arange(len(texts) + 1)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(first) - 1),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, every).astype(np.int32)), pa.array((hit - first[doc]).astype(np.int32))),
                pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(pairs[:, 0], every).astype(np.int32)), pa.array(self.names[pairs[:, 1]], pa.string())
                ),
            ],
            fields=[pa.field("n_words", pa.int64()), pa.field("words", pa.list_(pa.int32())), pa.field("items", pa.list_(pa.string()))],
        )


def pattern_blocks(benchmark: DataFrame) -> Iterator[Patterns]:
    """The benchmark's search tables, in blocks of about ``BLOCK_BYTES`` of text.

    Items are dealt by a hash, so each block reaches the driver and the tasks alone.
    An item without text or words has no test string; one without an id is named ''.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.col("text").alias("body")
    ).where("body IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("name", "body"), F.lit(blocks)) == block)
        yield Patterns([tuple(r) for r in own.collect()])


def _search(patterns: Patterns, text: Column) -> Column:
    shared = SparkSession.getActiveSession().sparkContext.broadcast(patterns)

    @F.arrow_udf(HITS)
    def run(texts: pa.Array) -> pa.Array:
        parts = [shared.value.hits(part) for part in chunks(texts)]
        return pa.concat_arrays(parts) if parts else shared.value.hits(texts)

    return run(text)


def with_hits(docs: DataFrame, benchmark: DataFrame, column: str) -> DataFrame:
    """``docs`` with ``column``: the words and items (``HITS``) found in ``text``, for all blocks together."""
    for i, patterns in enumerate(pattern_blocks(benchmark)):
        if i == 0:
            docs = docs.withColumn(column, _search(patterns, docs["text"]))
            continue
        # The hits so far are written first, so no task holds the tables of two blocks.
        new = unused(docs.columns, "more")
        more = cut(docs).withColumn(new, _search(patterns, F.col("text")))
        both = F.struct(
            F.col(f"{new}.n_words").alias("n_words"),
            F.array_union(f"{column}.words", f"{new}.words").alias("words"),
            F.array_union(f"{column}.items", f"{new}.items").alias("items"),
        )
        docs = more.withColumn(column, both).drop(new)
    return docs


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``, one row per document row.

    A null or empty text has no words and no hits. Items are told apart by item_id.
    """
    found = with_hits(documents.select("doc_id", "text"), benchmark, "hits")
    names = F.array_join(F.array_sort("hits.items"), ",")
    return found.select(
        "doc_id",
        "hits.n_words",
        F.size("hits.words").cast("bigint").alias("n_hit"),
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.size("hits.words") > 0).alias("contaminated"),
    )


def benchmark_hits_from(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_hits(load(spark, root, "documents"), load(spark, root, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test string, columns unchanged. A null or empty text holds none."""
    hits = unused(docs.columns, "hits")
    return with_hits(docs, benchmark, hits).where(F.size(f"{hits}.words") == 0).drop(hits)
