"""Adding up pairs inside a task, in memory that doesn't grow with the number of pairs.

A task gets lists of items that meet, ``left`` and ``right``, and has to add up all
pairs between them. It holds the lists only. The pairs are formed for some left items
at a time, with all their partners, so each step's sums are final.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIRS_AT_ONCE = 250_000  # Few enough for a processor's cache.
PIECE_BYTES = 64 << 20
ITEMS_AT_ONCE = 1_000_000


class Side(NamedTuple):
    """The lists of one side, end to end: numbered items, the weight of each, and where each row's list begins."""

    codes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, weights: np.ndarray, lengths: np.ndarray) -> Side:
        return cls(codes, weights, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))


def summed_pairs(left: Side, right: Side, keep: Callable) -> Iterator[tuple[np.ndarray, ...]]:
    """``(a, b, total, least)`` arrays, sorted by ``a`` and ``b``; all pairs of one ``a`` come together.

    A pair weighs the product of its items' weights. ``total`` is the sum and ``least``
    the smallest of these over all rows. ``keep(a, b)`` says which pairs count.
    """
    row = np.repeat(np.arange(len(left.starts) - 1, dtype=np.int32), np.diff(left.starts))
    order = np.argsort(left.codes, kind="stable")
    a, weight, row = left.codes[order], left.weights[order], row[order]
    del order
    partners = np.diff(right.starts).astype(np.int32)[row]
    before = np.zeros(len(a) + 1, np.int64)
    np.cumsum(partners, out=before[1:])
    width = int(right.codes.max(initial=0)) + 1

    def formed(part: slice) -> tuple[np.ndarray, ...]:
        n = partners[part]
        where = spans(right.starts[row[part]], n)
        keys, products = _ordered(
            np.repeat(a[part].astype(np.int64) * width, n) + right.codes[where],
            np.repeat(weight[part].astype(np.int64), n) * right.weights[where],
        )
        runs = np.flatnonzero(np.diff(keys, prepend=-1))
        # reduceat takes no empty list of runs.
        return keys[runs], np.add.reduceat(products, runs) if len(runs) else products, products[runs]

    ends = np.append(np.flatnonzero(np.diff(a)) + 1, len(a)) if len(a) else a
    begin = 0
    while begin < len(a):
        fits = int(np.searchsorted(before, before[begin] + PAIRS_AT_ONCE, side="right")) - 1
        whole = int(np.searchsorted(ends, fits, side="right"))
        if whole and ends[whole - 1] > begin:
            end = int(ends[whole - 1])
            sums = formed(slice(begin, end))
        else:  # One item with very many pairs: its sums grow piece by piece.
            end = int(ends[whole])
            sums = formed(slice(begin, begin))
            while begin < end:
                to = min(end, max(begin + 1, int(np.searchsorted(before, before[begin] + PAIRS_AT_ONCE, side="right")) - 1))
                sums = _merged(*(np.concatenate(both) for both in zip(sums, formed(slice(begin, to)))))
                begin = to
        begin = end
        x, y = np.divmod(sums[0], width)
        kept = keep(x, y)
        if kept.any():
            yield x[kept], y[kept], sums[1][kept], sums[2][kept]


def _ordered(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sorted by ``keys``, then ``values``, which are at least 0."""
    bits = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 64:  # Sorting one number is several times faster.
        both = np.sort(keys << bits | values)
        return both >> bits, both & ((1 << bits) - 1)
    order = np.lexsort((values, keys))
    return keys[order], values[order]


def _merged(keys: np.ndarray, total: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each key once, in order, with its sum and its smallest value."""
    if not len(keys):
        return keys, total, least
    order = np.argsort(keys)
    keys = keys[order]
    runs = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[runs], np.add.reduceat(total[order], runs), np.minimum.reduceat(least[order], runs)


def most_common(a: np.ndarray, b: np.ndarray, total: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(a, b, total)`` of each ``a``'s ``k`` largest totals, ties by ``b``."""
    most = int(total.max())
    keys, b = _ordered(a * (most + 1) + most - total, b)
    a, less = np.divmod(keys, most + 1)
    top = _first(a, k)
    return a[top], b[top], most - less[top]


def most_alike(a: np.ndarray, b: np.ndarray, total: np.ndarray, sizes: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(a, b, total)`` of each ``a``'s ``k`` pairs whose total is the largest part of both sizes together, ties by ``b``.

    The pairs come sorted by ``a`` and ``b``.
    """
    order = np.lexsort((-total / (sizes[a] + sizes[b] - total), a))
    top = order[_first(a[order], k)]
    return a[top], b[top], total[top]


def _first(a: np.ndarray, k: int) -> np.ndarray:
    """Whether each place is among the first ``k`` of its value in ``a``, which is sorted."""
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return np.arange(len(a)) - np.repeat(first, np.diff(np.append(first, len(a)))) < k


def numbered_items(*lists: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """The different items of all ``lists`` (see :func:`table`) in order, and each list's items as places among them."""
    flat = [pc.list_flatten(chunk) for column in lists for chunk in column.chunks]
    codes = pa.chunked_array(flat).unify_dictionaries().chunks
    items = codes[0].dictionary
    order = pc.sort_indices(items)
    place = np.empty(len(items), np.int32)
    place[order.to_numpy()] = np.arange(len(items), dtype=np.int32)
    found, at = [], 0
    for column in lists:
        found.append(place[np.concatenate([c.indices.to_numpy() for c in codes[at : at + column.num_chunks]])])
        at += column.num_chunks
    return items.take(order), found


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each span, one span after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def packed(values: np.ndarray) -> bytes:
    """Numbers of at least 0 in as few bytes each as the largest needs; the first byte says how many."""
    width = next(w for w in (1, 2, 4, 8) if int(values.max(initial=0)) < 1 << (8 * w - 1))
    return bytes([width]) + values.astype(f"<i{width}").tobytes()


def unpacked(value: pa.BinaryScalar) -> np.ndarray:
    data = value.as_buffer()
    return np.frombuffer(data, f"<i{data[0]}", offset=1)


def many_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task, so many at a time that their lists ``item`` hold about ``ITEMS_AT_ONCE`` items."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(pc.list_flatten(batch["item"]))
        if n >= ITEMS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def table(batches: Iterable[pa.RecordBatch], *items: str) -> pa.Table | None:
    """All rows of a task, or nothing. The lists in the columns ``items`` are held as numbers, each item once per piece."""
    pieces, held = [], []

    def close() -> None:
        rows = pa.Table.from_batches(held).combine_chunks()
        for name in items:
            at = rows.schema.get_field_index(name)
            coded = [_coded(c) for c in rows[name].chunks]
            rows = rows.set_column(at, name, pa.chunked_array(coded))
        pieces.append(rows)
        held.clear()

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            if sum(b.nbytes for b in held) > PIECE_BYTES:
                close()
    if held:
        close()
    return pa.concat_tables(pieces) if pieces else None


def _coded(lists: pa.ListArray) -> pa.ListArray:
    n = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    starts = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
    return pa.ListArray.from_arrays(starts, pc.list_flatten(lists).dictionary_encode(), mask=pc.is_null(lists))
