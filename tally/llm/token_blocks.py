"""Token ids of a corpus in compressed, independent blocks.

Documents are dealt into ranges of doc_id and sorted, so the ids stand in
ascending order over the whole data set. A range is written as rows of a Parquet
table; a row holds whole documents, their lengths, a dictionary of their distinct
ids by frequency, and their text as places in it, in blocks of
:mod:`tally.llm.range_coder`. Spark commits the files, so a lost executor costs a
task, and any row can be read alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tally.llm import range_coder
from tally.llm.arrow_text import LOWER_ASCII, chunks, utf8
from tally.operators.lineage import scratch_path
from tally.sources.tables import load

END_ID = 1
BLOCKS_PER_ROW = 3072  # blocks that are coded side by side
TEXT_BYTES = 1 << 22  # text that is encoded at a time
KNOWN_RUNS = 1 << 19  # distinct runs of characters whose ids a process remembers
NEW_RUNS = 1 << 6  # new runs that the tokenizer gets at a time
MARK = "\x01"  # stands between them
_SPACE, _LETTER, _OTHER, _WIDE = 0, 1, 4, 16  # kinds of bytes; only letter + other makes 5


def _kinds() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    table[0x80:] = _WIDE
    table[list(b"\t\n\v\f\r ")] = _SPACE
    table[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
    return table


def _byte_chars() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself where it is printable, else the next one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


def _is_plain(run: bytes) -> bool:
    """Whether a run has nothing but lower-case letters in their composed form."""
    if run.isascii():
        return run.isalpha() and run.islower()
    text = run.decode()
    return text.isalpha() and text == text.lower() and is_normalized("NFC", text)


_KIND = _kinds()
_BYTE_CHARS = _byte_chars()
_LOWER = np.frombuffer(LOWER_ASCII, np.uint8)
ROWS = "part int, before bigint, dictionary array<int>, dictionary_crc32 bigint, doc_ids array<{id}>, lengths array<bigint>, blocks array<binary>"


class _Numbers(dict):
    """Numbers strings as they are first asked for and lists the new ones."""

    def __init__(self, known=()):
        super().__init__(known)
        self.new: list[bytes] = []

    def __missing__(self, string: bytes) -> int:
        self[string] = number = len(self)
        self.new.append(string)
        return number


class _Coded:
    """Strings with their token ids, numbered as they are first asked for."""

    def __init__(self):
        self.numbers = _Numbers()
        self.ids, self.starts = np.zeros(1 << 10, np.uint32), np.zeros(1 << 10, np.int64)
        self.size = 0  # strings whose ids are known

    def number(self, strings: np.ndarray) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, strings), np.int64, len(strings))

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        """The ids of the next strings."""
        upto, size = self.starts[self.size] + np.cumsum(sizes), self.size + len(sizes)
        self.ids = _put(self.ids, self.starts[self.size], ids)
        self.starts = _put(self.starts, self.size + 1, upto)
        self.size = size

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered strings one after the other, and where each string's end."""
        start = self.starts.take(numbers)
        sizes = self.starts.take(numbers + 1) - start
        upto = np.cumsum(sizes)
        return self.ids.take(np.repeat(start - (upto - sizes), sizes) + np.arange(upto[-1] if len(upto) else 0)), upto

    def trim(self, limit: int) -> None:
        """Beyond ``limit`` strings keep the older half: frequent ones come early."""
        if len(self.numbers) > limit:
            self.size = limit // 2
            self.numbers = _Numbers(islice(self.numbers.items(), self.size))


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """``array`` with ``values`` from place ``at`` on, moved to twice the room when they don't fit."""
    if at + len(values) > len(array):
        array = np.concatenate([array[:at], np.empty(at + 2 * len(values), array.dtype)])
    array[at : at + len(values)] = values
    return array


class WordEncoder:
    """Encodes texts with a tokenizer that takes words one by one and ignores case.

    Such a tokenizer gives a text the ids of its words in turn, and a word those of its
    runs of letters and of other characters, unless an apostrophe or a special token
    ties them together. So every distinct run is encoded once and then looked up. Plain
    runs of letters go straight to its merges, as normalization and splitting would not
    change them, if its vocabulary marks the ends of words.
    """

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.mark = self._ids([MARK])[0]
        self.runs = _Coded()
        model = self.tokenizer.model
        self.merges = Tokenizer(model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        suffix = getattr(model, "end_of_word_suffix", None)
        pieces = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.closes = np.array([bool(suffix) and (piece or "").endswith(suffix) for piece in pieces])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letter_ids(self, runs: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """``(ids, sizes)`` of runs of lower-case letters."""
        texts = [r.decode() if r.isascii() else r.decode("latin-1").translate(_BYTE_CHARS) for r in runs]
        joined = [" ".join(texts[i : i + NEW_RUNS]) for i in range(0, len(texts), NEW_RUNS)]
        coded = [e.ids for e in self.merges.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(coded), np.uint32)
        return [(ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1))]

    def _other_ids(self, runs: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """``(ids, sizes)`` of any runs, encoded as texts with a mark after each run."""
        found = []
        for some in ([r.decode() for r in runs[i : i + NEW_RUNS]] for i in range(0, len(runs), NEW_RUNS)):
            ids = self._ids([f" {MARK} ".join(some) + f" {MARK}"])[0]
            ends = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(ends) == len(some):
                found.append((np.delete(ids, ends), np.diff(ends, prepend=-1) - 1))
            else:  # a run holds the mark itself
                coded = self._ids(some)
                found.append((np.concatenate(coded), np.array([len(c) for c in coded])))
        return found

    def _add_new(self) -> None:
        """Encode the runs met for the first time, letters apart from the rest."""
        new, self.runs.numbers.new = self.runs.numbers.new, []
        if not new:
            return
        plain = np.fromiter(map(_is_plain, new), bool, len(new)) & self.closes.any()
        letters, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        parts = self._letter_ids([new[i] for i in letters]) + self._other_ids([new[i] for i in others])
        coded, at = _Coded(), np.empty(len(new), np.int64)
        coded.add(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        at[np.concatenate([letters, others])] = np.arange(len(new))
        ids, upto = coded.take(at)
        self.runs.add(ids, np.diff(upto, prepend=0))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, lengths)`` of all texts, each closed by the end id."""
        self.runs.trim(KNOWN_RUNS)
        runs, runs_before = split_runs(*utf8(texts))
        distinct = runs.dictionary_encode()
        numbers = self.runs.number(distinct.dictionary.to_numpy(zero_copy_only=False))
        self._add_new()
        ids, upto = self.runs.take(numbers.take(distinct.indices.to_numpy()))
        ends = np.concatenate([[0], upto])[runs_before]
        return np.insert(ids, ends[1:], self.end_id), np.diff(ends) + 1


def split_runs(offsets: np.ndarray, data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """``(runs, runs before each text and in all)`` of texts given by their UTF-8 bytes.

    Runs end at white space and between a letter A-Z and any other ASCII character;
    A-Z are lower-cased. A word with an apostrophe or the start of a special token is
    one run and keeps its case.
    """
    kind = _KIND[data]
    real = kind != _SPACE
    before = np.concatenate([[_SPACE], kind[:-1]]).astype(np.uint8)[: len(kind)]
    before[offsets[:-1][np.diff(offsets) > 0]] = _SPACE
    first = real & (before == _SPACE)
    cut = kind + before == _LETTER + _OTHER
    lowered = _LOWER[data]
    ties = np.flatnonzero((data == ord("'")) | ((data == ord("<")) & (np.append(data[1:], 0) == ord("|"))))
    if len(ties):
        word = np.cumsum(first)
        tied = np.zeros(len(data) + 1, bool)
        tied[word[ties]] = True
        tied = tied[word]
        cut &= ~tied
        lowered = np.where(tied, data, lowered)
    first |= cut
    starts = np.append(np.flatnonzero(first[real]), np.count_nonzero(real)).astype(np.int32)
    runs = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(lowered[real])])
    return runs, np.concatenate([[0], np.cumsum(first)])[offsets]


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks of a Python process, so that it keeps the runs it knows."""
    return WordEncoder(path, end_id)


def _write_rows(tokenizer: str, end_id: int, id_kind: pa.DataType):
    limit = BLOCKS_PER_ROW * range_coder.BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, end_id)
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            text = np.concatenate(ids)
            counts = np.bincount(text)
            dictionary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
            number = np.zeros(len(counts), np.uint32)
            number[dictionary] = np.arange(len(dictionary))
            text = number[text]
            blocks = [text[i : i + range_coder.BLOCK] for i in range(0, len(text), range_coder.BLOCK)]
            coded = range_coder.encode(blocks)
            dictionary = dictionary.astype("<i4")
            columns = [[part], [before], [dictionary], [zlib.crc32(dictionary)], [pa.concat_arrays(doc_ids)], [np.concatenate(lengths)], [coded]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.list_(id_kind), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays(
                [pa.array([c.to_pylist() if isinstance(c, pa.Array) else c for c in column], k) for column, k in zip(columns, kinds, strict=True)],
                ["part", "before", "dictionary", "dictionary_crc32", "doc_ids", "lengths", "blocks"],
            )

        for batch in batches:
            at = 0
            for texts in chunks(batch.column("text"), TEXT_BYTES):
                found, sizes = encoder.encode(texts)
                ids.append(found)
                lengths.append(sizes)
                doc_ids.append(batch.column("doc_id").slice(at, len(texts)))
                at += len(texts)
                size += len(found)
                if size >= limit:
                    yield row()
                    before += size
                    doc_ids, lengths, ids, size = [], [], [], 0
        if size:
            yield row()

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``documents (doc_id, text)`` as a table of blocks at ``path``.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read. Each document is closed by ``end_id``; a null text has no other id. Null
    doc_ids come first; rows of equal doc_id stand in storage order.
    """
    kind = dict(documents.dtypes)["doc_id"]
    # The row number splits a doc_id that very many rows share.
    rows = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    arrow_kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    coded = ordered.mapInArrow(_write_rows(tokenizer, end_id, arrow_kind), ROWS.format(id=kind))
    coded.write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)``, one row per document of the table at ``path``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit numbers. ``with_ids=False`` leaves
    ``ids`` null. A damaged block or dictionary fails the read.
    """
    table = spark.read.parquet(path)
    kind = dict(table.dtypes)["doc_ids"].removeprefix("array<").removesuffix(">")
    schema = f"part int, doc_id {kind}, within bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            doc_ids, lengths = row.column("doc_ids").flatten(), row.column("lengths").flatten().to_numpy()
            blocks = row.column("blocks").flatten().to_pylist()
            dictionary = row.column("dictionary").flatten().to_numpy()
            if zlib.crc32(dictionary.astype("<i4")) != row.column("dictionary_crc32")[0].as_py():
                raise ValueError("damaged dictionary of token ids")
            ids = dictionary[np.concatenate(range_coder.decode(blocks))]
            ends = np.cumsum(lengths)
            data = memoryview(ids.astype("<u4")).cast("B")
            checks = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
            texts = pa.nulls(len(lengths), pa.list_(pa.int32()))
            if with_ids:
                texts = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(row.column("part")[0], len(lengths)), doc_ids, pa.array(row.column("before")[0].as_py() + ends - lengths),
                    pa.array(lengths), pa.array(checks, pa.int64()), texts,
                ],
                ["part", "doc_id", "within", "n_tokens", "ids_crc32", "ids"],
            )

    # One row per written file range: what all ranges before it hold.
    sizes = table.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("size"))
    earlier = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = sizes.select("part", earlier.alias("first"))
    return table.mapInArrow(run, schema).join(firsts, "part").select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )


def token_table(documents: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Write ``documents`` as token blocks at ``path`` and list them from there."""
    write_tokens(documents, path, tokenizer)
    return read_tokens(documents.sparkSession, path, with_ids=False).drop("ids")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_table_from(spark: SparkSession, root: str) -> DataFrame:
    return token_table(load(spark, root, "documents"), scratch_path(spark, "tokens"), default_tokenizer())
