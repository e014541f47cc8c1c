"""Counting pairs of items that share a group, without a row per pair between machines.

Items are dealt to blocks by a hash, and each pair of blocks is a cell. A group sends
its items of two blocks once to their cell, and the cell's task forms the pairs and
adds them up. A group of ``n`` items so sends about ``n`` times the number of blocks
and not ``n * n`` rows. Many groups travel together, so that a cell gets the name of an
item once for all of them. All pairs of a frequent item are spread over as many cells as
there are blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.pair_counts import Side, lengths, many_items, most_common, numbered_items, packed, spans, summed_pairs, table, unpacked


def unordered_pairs(
    groups: DataFrame, *carried: str, known: DataFrame | None = None, listed: bool = False, best: Callable | None = None
) -> DataFrame:
    """``(a, b, count, ...)``: each two different items that share a group, once.

    ``groups`` has a column ``items``, an array of structs ``(item, n, ...)`` in which
    each item stands once. ``count`` is the sum of ``n * n`` over the groups. A field in
    ``carried`` is a bigint that depends on the item alone and comes back as ``<field>_a``
    and ``<field>_b``. These fields can stand in ``known (item, ...)`` in place of the
    groups, which sends them once to each cell and not with every group. Items that are
    not in ``known`` are then left out.

    With ``listed`` the rows are ``(a, b, count)`` with arrays of all ``b`` that a cell has
    for an ``a``, and of their counts. With ``best`` they are the pairs that
    ``best(a, b, count, *fields)`` takes from all that a cell has for some ``a``; it gets
    arrays, with items as places in the fields. Either way each pair comes from both sides.
    """
    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = ceil(sqrt(2 * parts))
    kind = groups.schema["items"].dataType.elementType["item"].dataType.simpleString()
    block = F.transform("items.item", lambda i: F.pmod(F.xxhash64(i), F.lit(n_blocks)).cast("int")).alias("block")
    sent = carried if known is None else ()
    lists = groups.select(*[F.col(f"items.{f}").alias(f) for f in ("item", "n", *sent)], block)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in many_items(batches):
            yield from _packed_cells(rows, n_blocks, sent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = table(batches, "item")
        if rows is None:
            return
        names, (codes,) = numbered_items(rows["item"])
        values, complete = np.zeros((len(carried), len(names)), np.int64), np.full(len(names), not carried)
        for i, f in enumerate(carried):
            described = codes[np.repeat(pc.is_valid(rows[f]).to_numpy(), lengths(rows["item"]))]
            values[i, described] = pc.list_flatten(rows[f]).to_numpy()
            complete[described] = True
        own = np.split(codes, np.cumsum(lengths(rows["item"]))[:-1])
        with_l, with_r = (pc.is_valid(rows[side]).to_numpy() for side in "lr")
        for chosen, right, keep in ((with_l & ~with_r, "l", np.less), (with_r, "r", np.not_equal)):
            if not chosen.any():
                continue
            some, part = [own[i] for i in np.flatnonzero(chosen)], rows.filter(pa.array(chosen))
            sides = {s: _side(part, s, some) for s in {"l", right}}
            ways = {("l", right)}
            if listed or best:
                ways, keep = ways | {(right, "l")}, np.not_equal
            for one, other in ways:
                for a, b, total, _ in summed_pairs(sides[one], sides[other], lambda a, b: keep(a, b) & complete[a] & complete[b]):
                    if listed:
                        yield _lists(names, a, b, total)
                        continue
                    if best:
                        a, b, total = best(a, b, total, *values)
                    more = [pa.array(v[side]) for v in values for side in (a, b)]
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), *more, pa.array(total)], found)

    packed = ", ".join(["cell int", f"item array<{kind}>", *[f"{c} array<bigint>" for c in sent], *[f"{c} binary" for c in PACKED]])
    found = ["a", "b", *[f"{c}_{side}" for c in carried for side in "ab"], "count"]
    one_by_one = ", ".join([f"a {kind}", f"b {kind}", *[f"{c} bigint" for c in found[2:]]])
    schema = f"a {kind}, b array<{kind}>, count array<bigint>" if listed else one_by_one
    cells = lists.mapInArrow(deal, packed)
    if known is not None:
        cells = cells.unionByName(_known_cells(known, carried, n_blocks, parts), allowMissingColumns=True)
    return cells.repartitionById(parts, "cell").drop("cell").mapInArrow(run, schema)


def _known_cells(known: DataFrame, carried: Sequence[str], n_blocks: int, parts: int) -> DataFrame:
    """``(cell, item, ...)``: lists of the items of ``known`` and their fields, for each cell of their block."""
    part = F.pmod(F.xxhash64("item"), F.lit(n_blocks * parts)).alias("part")
    lists = known.groupBy(part).agg(*[F.collect_list(c).alias(c) for c in ("item", *carried)])
    block = F.col("part") % n_blocks

    def cell(other: Column) -> Column:
        high = F.greatest(block, other)
        return (F.shiftright(high * (high + 1), 1) + F.least(block, other)).cast("int")

    blocks = F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))
    return lists.select(F.explode(F.transform(blocks, cell)).alias("cell"), "item", *carried)


def _lists(names: pa.Array, a: np.ndarray, b: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
    """A row for each different ``a``, which is sorted, with its ``b`` and their totals."""
    first = np.flatnonzero(np.diff(a, prepend=-1))
    ends = pa.array(np.append(first, len(a)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, v) for v in (names.take(pa.array(b)), pa.array(total))]
    return pa.RecordBatch.from_arrays([names.take(pa.array(a[first])), *lists], ["a", "b", "count"])


PACKED = ["l", "l_n", "l_size", "r", "r_n", "r_size"]


def _packed_cells(rows: pa.Table, n_blocks: int, carried: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """One row per cell with what all ``rows (item, n, ..., block)`` send there.

    It names each item once. ``l`` and ``r`` are the lists of the two blocks, end to end,
    as places among the names, with weights and list lengths. The pairs within one block
    need its items once, so ``r`` is null.
    """
    items = pc.list_flatten(rows["item"]).combine_chunks().dictionary_encode()
    n = lengths(rows["item"])
    flat = {f: pc.list_flatten(rows[f]).to_numpy() for f in ("n", "block", *carried)}
    codes, names = items.indices.to_numpy(), items.dictionary
    values = np.zeros((len(carried), len(names)), np.int64)
    for i, f in enumerate(carried):
        values[i, codes] = flat[f]
    order = np.argsort(flat["block"], kind="stable")
    codes, weights = codes[order], flat["n"][order]
    key = flat["block"][order].astype(np.int64) * len(n) + np.repeat(np.arange(len(n)), n)[order]
    start = np.flatnonzero(np.diff(key, prepend=-1))
    size = np.diff(np.append(start, len(key)))
    block, row = np.divmod(key[start], len(n))
    ends = np.searchsorted(block, np.arange(n_blocks + 1))
    for x in range(n_blocks):
        mine = np.arange(ends[x], ends[x + 1])
        place = np.full(len(n), -1)
        place[row[mine]] = mine
        cells = []
        for y in range(x, n_blocks):
            partner = place[row[ends[y] : ends[y + 1]]]
            met = partner >= 0
            sides = [mine[size[mine] > 1]] if x == y else [partner[met], ends[y] + np.flatnonzero(met)]
            if not len(sides[0]):
                continue
            at = [spans(start[s], size[s]) for s in sides]
            used = np.zeros(len(names), bool)
            for i in at:
                used[codes[i]] = True
            local, used = np.cumsum(used) - 1, np.flatnonzero(used)
            lists = [packed(v) for s, i in zip(sides, at) for v in (local[codes[i]], weights[i], size[s])]
            cells.append([y * (y + 1) // 2 + x, names.take(pa.array(used)), *[v[used] for v in values], *lists, *[None] * (6 - len(lists))])
        if cells:
            cell, named, *rest = zip(*cells)
            ends_of = pa.array(np.cumsum([0, *map(len, named)]), pa.int32())
            per_name = [pa.ListArray.from_arrays(ends_of, v) for v in (pa.concat_arrays(named), *[pa.array(np.concatenate(v)) for v in rest[: len(carried)]])]
            columns = [pa.array(cell, pa.int32()), *per_name, *[pa.array(v, pa.binary()) for v in rest[len(carried) :]]]
            yield pa.RecordBatch.from_arrays(columns, ["cell", "item", *carried, *PACKED])


def _side(rows: pa.Table, side: str, own: list[np.ndarray]) -> Side:
    """The lists of one side of packed cells; ``own`` has the numbers of each cell's names."""
    codes = np.concatenate([names[unpacked(v)] for names, v in zip(own, rows[side])])
    return Side.of(codes, *[np.concatenate([unpacked(v) for v in rows[f"{side}_{f}"]]) for f in ("n", "size")])


def crossed_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(a, b)``: the different pairs of ``left (key, a)`` and ``right (key, b)`` with a key in common, without ``a = b``."""
    return _from_cells(_crossed_cells(left, right), left, right, "a", "b", lambda *sums: sums).select("a", "b")


def crossed_sizes(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(a, size)``: how many pairs of :func:`crossed_pairs` each ``a`` has."""

    def sizes(a: np.ndarray, b: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.diff(a, prepend=-1))
        return a[first], np.diff(np.append(first, len(a)))

    some = _from_cells(_crossed_cells(left, right), left, right, "a", None, sizes)
    return some.groupBy("a").agg(F.sum("n").alias("size"))


def most_crossed(left: DataFrame, right: DataFrame, without: DataFrame, k: int) -> DataFrame:
    """``(b, a, n)``: for each ``b`` the ``k`` different ``a`` with most keys in common, ties by ``a``.

    Pairs that stand in ``without (a, b)`` are left out. A ``b`` has up to ``k`` rows from
    each cell with some of its ``a``.
    """

    return _from_cells(_crossed_cells(left, right, without), left, right, "b", "a", lambda *sums: most_common(*sums, k))


def _crossed_cells(left: DataFrame, right: DataFrame, marked: DataFrame | None = None) -> DataFrame:
    """``(l, r, weight)``: lists of ``a`` and of ``b`` that have a key in common, all of a pair's in one task.

    Rows of ``marked (a, b)`` are added with weight 0, the others have 1. ``a`` has fewer
    blocks than ``b``, for keys with many more ``b`` than ``a``. Each task has one cell:
    with more cells, every item would be sent more often.
    """
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_a = ceil(sqrt(parts) / 2)
    n_b = max(1, parts // n_a)
    block_a = F.pmod(F.xxhash64("a"), F.lit(n_a)).cast("int").alias("block_a")
    block_b = F.pmod(F.xxhash64("b"), F.lit(n_b)).cast("int").alias("block_b")
    some_a = left.groupBy("key", block_a).agg(F.collect_list("a").alias("l"))
    some_b = right.groupBy("key", block_b).agg(F.collect_list("b").alias("r"))
    cell = (F.col("block_a") * n_b + F.col("block_b")).alias("cell")
    cells = some_a.join(some_b, "key").select(cell, "l", "r", F.lit(1).cast("bigint").alias("weight"))
    if marked is not None:
        lists = marked.groupBy("a", block_b).agg(F.collect_list("b").alias("r")).withColumn("block_a", block_a)
        cells = cells.unionByName(lists.select(cell, F.array("a").alias("l"), "r", F.lit(0).cast("bigint").alias("weight")))
    return cells.repartitionById(parts, "cell").select("l", "r", "weight")


def _from_cells(cells: DataFrame, left: DataFrame, right: DataFrame, one: str, other: str | None, result: Callable) -> DataFrame:
    """What ``result`` makes of the pairs of each ``one`` in a task: its items, those of ``other``, and numbers ``n``."""
    kinds = {"a": left.schema["a"].dataType.simpleString(), "b": right.schema["b"].dataType.simpleString()}
    items = [c for c in (one, other) if c]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = table(batches, "l", "r")
        if rows is None:
            return
        names, (l, r) = numbered_items(rows["l"], rows["r"])
        n_l, n_r = lengths(rows["l"]), lengths(rows["r"])
        sides = {"a": Side.of(l, np.repeat(rows["weight"].to_numpy().astype(np.int8), n_l), n_l), "b": Side.of(r, np.ones(len(r), np.int8), n_r)}
        del rows
        for x, y, total, least in summed_pairs(sides[one], sides["b" if one == "a" else "a"], np.not_equal):
            new = least > 0
            if new.any():
                found = result(x[new], y[new], total[new])
                columns = [names.take(pa.array(c)) for c in found[:-1]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found[-1])], [*items, "n"])

    return cells.mapInArrow(run, ", ".join([f"{c} {kinds[c]}" for c in items] + ["n bigint"]))
