"""Byte-level views of Arrow string columns, shared by the text operators.

Texts reach Python in Arrow batches. Working on their UTF-8 bytes avoids one
Python object per character or word, and `chunks` keeps the temporary arrays of
a batch small even when it holds very long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, bytes)`` of a string or binary array; a null counts as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = column.cast(wide)
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``column`` of about ``max_bytes`` bytes, one text at least."""
    offsets, _ = utf8(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = max(end, start + 1)
        yield column.slice(start, end - start)
        start = end


def _lower_words_table() -> bytes:
    """Maps a byte to itself in a word (0-9, a-z, non-ASCII), A-Z to a-z, the rest to a blank."""
    table = bytearray(b" " * 256)
    for b in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)):
        table[b] = b
    for b in range(0x41, 0x5B):
        table[b] = b + 32
    return bytes(table)


LOWER_WORDS = _lower_words_table()
LOWER_ASCII = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(LOWER_WORDS).split()
