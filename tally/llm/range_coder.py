"""Adaptive range coder for blocks of token ids, numbered from 0 with the frequent ones first.

A block is coded from a fresh model, so it can be read alone. Before each id the
model has three predictions: the id that last followed the two ids before
(order 2), the one that last followed the id before (order 1), and how often ids of
each class of frequency have come up (order 0). What is coded is which of them was
right: the order-2 id, the order-1 id, or a class followed by the place in it. The
probabilities of these outcomes mix the counts under the two predictions' current
confidences with the block's overall counts, so each order gets the weight that it
has earned.

Python would be slow id by id, so the blocks of a batch are coded side by side:
one numpy step codes the next id of every block. The writer knows all ids, so it
finds at once which predictions come true; only the arithmetic goes step by step.
The reader has to keep the remembered ids up to date as it goes. They are few, as
they are read at random places.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 2048
HEADER = struct.Struct("<4sIII")  # mark, number of ids, crc32 of the ids, crc32 of the code
MARK = b"TBK3"

_SLOTS = 1 << 7  # remembered successors per order and block
_OUTCOMES = 19  # order-2 id, order-1 id, 17 classes of ids
_ROW = 24  # a row of probability bounds: 0, the end of each outcome, filling
_CONTEXTS = 4  # whether the last prediction from the same slot came true, for order 2 and order 1
_SCALE = 14  # bits of a probability
_STEPS = 64  # steps whose outcomes are looked up together
_LANES = 64  # blocks whose predictions are checked together
_LOW_RANGE = np.uint64(1 << 31)
_WORD = np.uint64(32)
_CLASS = np.floor(np.log2(np.arange(1, (1 << 16) + 1))).astype(np.uint8)  # of id i: bits of i + 1, less one

_BITS = np.maximum(np.arange(_OUTCOMES) - 2, 0).astype(np.uint64)  # of each outcome: bits of the place in its class
_FIRST = (np.uint64(1) << _BITS) - np.uint64(1)  # the first id of its class


def _slot(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Where the successor of two ids is remembered."""
    both = last * 40503 + before * 30011
    return (both ^ (both >> 12)) & (_SLOTS - 1)


def _next_mix(seen: int) -> int:
    """When probabilities set after ``seen`` ids are set anew: ever more rarely, as they settle."""
    return seen + max(16, seen)


def _bounds(counts: np.ndarray) -> np.ndarray:
    """Probability bounds from each block's counts of outcomes by context."""
    own = counts.reshape(-1, _CONTEXTS, _OUTCOMES).astype(np.float32)
    overall = own.sum(axis=1, keepdims=True)
    overall = (overall + 0.5) / (overall.sum(axis=2, keepdims=True) + 0.5 * _OUTCOMES)
    weights = own + 8 * overall
    share = weights / weights.sum(axis=2, keepdims=True) * ((1 << _SCALE) - _OUTCOMES)
    bounds = np.full((len(own), _CONTEXTS, _ROW), (1 << 16) - 1, np.uint16)
    bounds[:, :, 0] = 0
    bounds[:, :, 1 : _OUTCOMES + 1] = np.cumsum(np.floor(share).astype(np.int32) + 1, axis=2)
    bounds[:, :, _OUTCOMES] = 1 << _SCALE
    return bounds.reshape(-1)


def _came_true(ids: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each id is the one last seen in its slot, and whether the prediction before from that slot came true."""
    order = np.argsort(slots, axis=1, kind="stable")
    slots, ids = np.take_along_axis(slots, order, 1), np.take_along_axis(ids, order, 1)
    again = slots[:, 1:] == slots[:, :-1]
    right = ids == 0  # what an empty slot predicts
    right[:, 1:] = ids[:, 1:] == ids[:, :-1] * again
    found = right.astype(np.uint8)
    found[:, 1:] += (right[:, :-1] & again) * np.uint8(2)
    np.put_along_axis(found, order, found.copy(), 1)
    return (found & 1).astype(bool), found >> 1


def _outcomes(ids: np.ndarray) -> np.ndarray:
    """Context and outcome of each id of some blocks, as one number."""
    last = np.zeros((2, *ids.shape), np.uint32)
    last[0, :, 1:], last[1, :, 2:] = ids[:, :-1], ids[:, :-2]
    right2, past2 = _came_true(ids, _slot(*last).astype(np.uint8))
    right1, past1 = _came_true(ids, (last[0] & (_SLOTS - 1)).astype(np.uint8))
    outcome = np.where(right2, 0, np.where(right1, 1, _CLASS.take(ids) + 2))
    return (past2 * 2 + past1).astype(np.uint16) * _OUTCOMES + outcome


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of ids (below 2^16) as bytes."""
    if any(len(b) and int(b.max()) >= 1 << 16 for b in blocks):
        raise ValueError("ids must fit in 16 bits")
    by_length = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    sizes = np.array([len(blocks[i]) for i in by_length], np.int64)
    steps = int(sizes.max(initial=0))
    by_block = np.zeros((len(blocks), steps), np.uint16)
    for lane, i in enumerate(by_length):
        by_block[lane, : sizes[lane]] = blocks[i]
    text, outcomes = np.ascontiguousarray(by_block.T), np.empty((steps, len(blocks)), np.uint16)
    for i in range(0, len(blocks), _LANES):
        outcomes[:, i : i + _LANES] = _outcomes(by_block[i : i + _LANES]).T
    words = np.zeros((len(blocks), steps + 4), np.uint64)  # a step writes a word at most
    flat, width = words.reshape(-1), words.shape[1]
    # Place 0 takes the carry of the first word, which never comes.
    at = np.arange(len(blocks)) * width + 1
    low, span = np.zeros(len(blocks), np.uint64), np.full(len(blocks), 1 << 63, np.uint64)
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    first_row = np.arange(len(blocks)) * _CONTEXTS
    counts = np.zeros(len(blocks) * _CONTEXTS * _OUTCOMES, np.int64)
    mixed, begin = 0, 0
    while begin < steps:
        if begin == mixed:
            bounds, mixed = _bounds(counts), _next_mix(begin)
        stop = min(begin + _STEPS, mixed, steps)
        context, outcome = np.divmod(outcomes[begin:stop].astype(np.int64), _OUTCOMES)
        row = first_row + context
        counts += np.bincount((row * _OUTCOMES + outcome).reshape(-1), minlength=len(counts))
        starts = bounds.take(row * _ROW + outcome).astype(np.uint64)
        shares = bounds.take(row * _ROW + outcome + 1) - starts
        bits = _BITS.take(outcome)
        places = (text[begin:stop] - _FIRST.take(outcome)) * (outcome > 1)
        for t in range(begin, stop):
            lanes, i = int(active[t]), t - begin
            own_low = low[:lanes]
            unit = span[:lanes] >> np.uint64(_SCALE)
            part = (unit * shares[i, :lanes]) >> bits[i, :lanes]
            moved = own_low + unit * starts[i, :lanes] + part * places[i, :lanes]
            carry = np.flatnonzero(moved < own_low)
            if len(carry):
                flat[at[carry] - 1] += np.uint64(1)
            full = np.flatnonzero(part < _LOW_RANGE)
            place, value = at[full], moved[full]
            flat[place] = value >> _WORD
            at[full] = place + 1
            moved[full] = value << _WORD
            part[full] <<= _WORD
            low[:lanes], span[:lanes] = moved, part
        begin = stop
    flat[at], flat[at + 1] = low >> _WORD, low & np.uint64(0xFFFFFFFF)
    while (over := words >> _WORD).any():
        words &= np.uint64(0xFFFFFFFF)
        words[:, :-1] += over[:, 1:]
    out: list[bytes] = [b""] * len(blocks)
    for lane, i in enumerate(by_length):
        code = words[lane, 1 : at[lane] - lane * width + 2].astype("<u4").tobytes() if sizes[lane] else b""
        out[i] = HEADER.pack(MARK, sizes[lane], zlib.crc32(np.asarray(blocks[i], "<u4").tobytes()), zlib.crc32(code)) + code
    return out


def decode(blocks: list[bytes]) -> list[np.ndarray]:
    """The ids (uint32) of each block; a damaged block raises ValueError."""
    heads = [HEADER.unpack_from(b) for b in blocks]
    for b, (mark, _, _, check) in zip(blocks, heads, strict=True):
        if mark != MARK or zlib.crc32(memoryview(b)[HEADER.size :]) != check:
            raise ValueError("damaged token block")
    by_length = sorted(range(len(blocks)), key=lambda i: -heads[i][1])
    sizes = np.array([heads[i][1] for i in by_length])
    steps = int(sizes.max(initial=0))
    codes = [np.frombuffer(blocks[i], "<u4", offset=HEADER.size) for i in by_length]
    starts = np.concatenate(([0], np.cumsum([len(c) for c in codes]))).astype(np.int64)
    flat = np.concatenate([*codes, np.zeros(4, np.uint32)]).astype(np.uint64)
    at = starts[:-1] + 2
    value = flat[starts[:-1]] << _WORD | flat[starts[:-1] + 1]
    span = np.full(len(blocks), 1 << 63, np.uint64)
    text = np.zeros((steps, len(blocks)), np.uint32)
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    successors = np.zeros(2 * len(blocks) * _SLOTS, np.int32)  # id * 2 + whether its slot's last prediction came true
    slot_base = np.arange(2 * len(blocks)).reshape(2, -1) * _SLOTS
    first_row = np.arange(len(blocks)) * _CONTEXTS
    counts = np.zeros(len(blocks) * _CONTEXTS * _OUTCOMES, np.int64)
    # Rows and outcomes not counted yet; what stands for an ended block counts for that block alone.
    seen = np.tile(first_row * _OUTCOMES, (_STEPS, 1))
    last = np.zeros((2, len(blocks)), np.int64)
    slots = np.empty_like(last)
    mixed, counted = 0, 0
    for t in range(steps):
        lanes = int(active[t])
        if t == mixed or t - counted == _STEPS:
            counts += np.bincount(seen[: t - counted].reshape(-1), minlength=len(counts))
            counted = t
        if t == mixed:
            bounds, mixed = _bounds(counts), _next_mix(t)
            rows = bounds.reshape(-1, _ROW)
        if lanes < last.shape[1]:  # the other blocks have ended
            last, slots, slot_base, first_row = last[:, :lanes], slots[:, :lanes], slot_base[:, :lanes], first_row[:lanes]
        slots[0] = _slot(last[0], last[1])
        slots[1] = last[0] & (_SLOTS - 1)
        places = (slots + slot_base).reshape(-1)
        entries = successors.take(places).reshape(2, -1)
        past, predicted = entries & 1, entries >> 1
        row = first_row + (past[0] * 2 + past[1])
        own_value = value[:lanes]
        unit = span[:lanes] >> np.uint64(_SCALE)
        share = own_value // unit
        # The number of bounds not above the share, eight flags counted at a time.
        reached = rows.take(row, axis=0) <= share.astype(np.uint16)[:, None]
        reached = np.bitwise_count(reached.view(np.uint64))
        outcome = (reached[:, 0] + reached[:, 1] + reached[:, 2]).astype(np.int64) - 1
        seen[t - counted, :lanes] = row * _OUTCOMES + outcome
        bound = row * _ROW + outcome
        start, end = bounds.take(bound).astype(np.uint64), bounds.take(bound + 1)
        part = (unit * (end - start)) >> _BITS.take(outcome)
        left = own_value - unit * start
        inside = left // part
        left -= inside * part
        ids = (inside + _FIRST.take(outcome)).astype(np.int32)
        np.copyto(ids, predicted[1], where=outcome == 1)
        np.copyto(ids, predicted[0], where=outcome == 0)
        text[t, :lanes] = ids
        full = np.flatnonzero(part < _LOW_RANGE)
        place = at[full]
        left[full] = left[full] << _WORD | flat[place]
        at[full] = place + 1
        part[full] <<= _WORD
        value[:lanes], span[:lanes] = left, part
        successors[places] = (ids * 2 + (predicted == ids)).reshape(-1)
        last[1] = last[0]
        last[0] = ids
    out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(blocks)
    for lane, i in enumerate(by_length):
        out[i] = np.ascontiguousarray(text[: sizes[lane], lane])
        if zlib.crc32(out[i].tobytes()) != heads[i][2]:
            raise ValueError("damaged token block")
    return out
