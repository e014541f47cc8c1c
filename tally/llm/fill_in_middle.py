"""Fill-in-the-middle examples: a text's middle moves to its end.

Two cuts between units (lines) divide a text into prefix, middle and suffix. The
text is looked at in blocks of fixed size. A Fenwick tree over the blocks holds how
many units end and how many characters begin in each; descending it finds the block
of a cut and the characters before it, so only that block is searched for the exact
place. The pieces are joined with marks that say which is which, and the marks alone
give the text back.

The cuts and the order of the pieces follow from a hash of doc_id and a seed, so
every run makes the same examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.arrow_text import chunks, utf8
from tally.sources.tables import load

MARKS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
BLOCK = 4096
SEED = 7
_NEW_LINE = 10
_RESULT = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class UnitTree:
    """Counts of unit ends and characters in the blocks of a text, as a Fenwick tree."""

    def __init__(self, data: np.ndarray):
        self.data = data
        starts = np.arange(0, len(data), BLOCK)
        counts = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            counts[1:, 0] = np.add.reduceat(data == _NEW_LINE, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)
        self.units = int(counts[:, 0].sum()) + bool(len(data) and data[-1] != _NEW_LINE)
        self.chars = int(counts[:, 1].sum())
        step = 1
        while 2 * step < len(counts):
            # A node adds the one whose range ends halfway through its own.
            counts[2 * step :: 2 * step] += counts[step : len(counts) - step : 2 * step]
            step *= 2
        self.tree, self.top = counts, step

    def cut(self, units: int) -> tuple[int, int]:
        """``(bytes, characters)`` of the first ``units`` units."""
        if units >= self.units:
            return len(self.data), self.chars
        block, left, chars, step = 0, units, 0, self.top
        while step:
            if block + step < len(self.tree) and self.tree[block + step, 0] < left:
                block += step
                left -= int(self.tree[block, 0])
                chars += int(self.tree[block, 1])
            step //= 2
        if not left:
            return 0, 0
        inside = self.data[block * BLOCK : (block + 1) * BLOCK]
        size = int(np.flatnonzero(inside == _NEW_LINE)[left - 1]) + 1
        return block * BLOCK + size, chars + int(np.count_nonzero((inside[:size] & 0xC0) != 0x80))


def _example(text: bytes, h: list[int], rate: int, spm_rate: int, marks: list[bytes]) -> tuple:
    """``(units, form, prefix and middle characters, output)`` of one text."""
    tree = UnitTree(np.frombuffer(text, np.uint8))
    if not text or h[2] % 100 >= rate or any(m in text for m in marks):
        return tree.units, "plain", None, None, text
    (a, a_chars), (b, b_chars) = (tree.cut(k) for k in sorted(x % (tree.units + 1) for x in h[:2]))
    prefix, suffix, middle = (m + piece for m, piece in zip(marks, (text[:a], text[b:], text[a:b]), strict=True))
    form = "spm" if h[3] % 100 < spm_rate else "psm"
    first = suffix + prefix if form == "spm" else prefix + suffix
    return tree.units, form, a_chars, b_chars - a_chars, first + middle


def _check(marks: tuple[str, str, str]) -> None:
    """Marks can't be mistaken for text or for each other at any cut."""
    starts = {m[:1] for m in marks}
    prefixed = any(a != b and b.startswith(a) for a in marks for b in marks)
    if "" in starts or len(set(marks)) < 3 or prefixed or any(c in m[1:] for c in starts for m in marks):
        raise ValueError("marks must differ, and the first character of each may stand nowhere else in them")


def fill_in_middle(
    documents: DataFrame, rate: int = 100, spm_rate: int = 50, seed: int = SEED, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for each row of ``documents``.

    ``n`` counts lines. ``rate`` per cent of the texts are transformed, ``spm_rate``
    per cent of those with the suffix first ("spm"), the others with the prefix
    first ("psm"). Empty texts and those that hold a mark stay "plain", with null
    sizes. A null text counts as empty, a null doc_id is hashed as an empty one.
    Equal rows give equal examples; other columns are ignored.
    """
    _check(marks)
    mark_bytes = [m.encode() for m in marks]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(batch.column("text")):
                here = batch.slice(done, len(part))
                done += len(part)
                offsets, data = utf8(part)
                data, ends = data.tobytes(), offsets.tolist()
                hashes = here.column("h").to_pylist()
                made = [
                    _example(data[a:b], [int(h[i : i + 8], 16) for i in range(0, 32, 8)], rate, spm_rate, mark_bytes)
                    for a, b, h in zip(ends[:-1], ends[1:], hashes, strict=True)
                ]
                n, form, before, middle, output = zip(*made, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        here.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()),
                        pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", *(c.split()[0] for c in _RESULT.split(", "))],
                )

    h = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = documents.select("doc_id", "text", h.alias("h"))
    return rows.mapInArrow(transform, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_RESULT}")


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made of."""
    _check(marks)
    pieces = F.split(output, "|".join(map(re.escape, marks)), -1)
    first, second, middle = (pieces[i] for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )


def example_report(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's example and of the text restored from it."""
    made = fill_in_middle(load(spark, root, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
