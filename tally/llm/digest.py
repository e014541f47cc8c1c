"""Fingerprints of documents that stay close when a text is edited.

Every three neighbouring bytes of a text are hashed into one of ``BUCKETS``
counters. The digest says for each counter in which quarter of all counters it
lies, which an edit of part of the text changes little, and holds the text's
length on a logarithmic scale. Two digests are compared bucket by bucket; the sum
of the differences is bounded, so it becomes a likeness between 0 and 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.arrow_text import chunks, utf8

BUCKETS = 256
# Quarters of two unrelated texts differ by 1.25 a bucket on average; that or more is no likeness.
UNRELATED = 1.25 * BUCKETS
LENGTH_WEIGHT = 4
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _bucket_tables() -> np.ndarray:
    """For each place in a triplet and each byte a random number; their xor picks the bucket."""
    return np.random.default_rng(1).integers(0, BUCKETS, (3, 256), dtype=np.uint8)


_TABLES = _bucket_tables()


def _digests(texts: pa.Array) -> np.ndarray:
    """One row of bytes per text: two bits a bucket, then the length."""
    offsets, data = utf8(texts)
    n = np.diff(offsets)
    # Two zero bytes end each text, so that the shortest have triplets too.
    starts = offsets[:-1] + 2 * np.arange(len(n))
    ends, data = offsets.tolist(), data.tobytes()
    joined = b"".join(data[a:b] + b"\0\0" for a, b in zip(ends[:-1], ends[1:], strict=True))
    padded = np.frombuffer(joined + b"\0\0", np.uint8)
    bucket = _TABLES[0][padded[:-2]] ^ _TABLES[1][padded[1:-1]] ^ _TABLES[2][padded[2:]]
    counts = np.empty((len(n), BUCKETS), np.int64)
    for i, (a, k) in enumerate(zip(starts.tolist(), n.tolist(), strict=True)):
        counts[i] = np.bincount(bucket[a : a + k], minlength=BUCKETS)
    edges = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarter = sum((counts > edges[:, [q]]).astype(np.uint8) for q in range(3))
    codes = quarter.reshape(len(n), -1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    length = np.minimum(np.round(8 * np.log2(n + 1.0)), 255).astype(np.uint8)
    return np.hstack([codes.astype(np.uint8), length[:, None]])


def digest_array(texts: pa.Array) -> pa.Array:
    """The digest of each text in hexadecimal; a null counts as empty."""
    out = []
    for part in chunks(texts):
        found = _digests(part)
        digits = np.stack([_HEX[found >> 4], _HEX[found & 15]], axis=2).reshape(len(found), -1)
        out += [row.tobytes().decode() for row in digits]
    return pa.array(out, pa.string())


def _parse(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(quarters, lengths)`` of digests."""
    size = BUCKETS // 4 + 1
    _, text = utf8(digests)
    value = np.where(text >= 97, text - 87, text - 48).astype(np.uint8).reshape(-1, size, 2)
    codes = value[:, :, 0] << 4 | value[:, :, 1]
    return (codes[:, :-1, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).reshape(len(codes), BUCKETS), codes[:, -1]


def likeness_array(first: pa.Array, second: pa.Array) -> pa.Array:
    """From 0 (unrelated) to 1 (equal digests); null if either is null."""
    known = np.asarray(first.is_valid()) & np.asarray(second.is_valid())
    out = np.zeros(len(known))
    mask = pa.array(known)
    (a, a_length), (b, b_length) = _parse(first.filter(mask)), _parse(second.filter(mask))
    apart = np.abs(a.astype(np.int16) - b).sum(axis=1) + LENGTH_WEIGHT * np.abs(a_length.astype(np.int16) - b_length)
    out[known] = np.maximum(0, 1 - apart / UNRELATED)
    return pa.array(out, mask=~known)


text_digest = F.arrow_udf(digest_array, T.StringType())
likeness = F.arrow_udf(likeness_array, T.DoubleType())
