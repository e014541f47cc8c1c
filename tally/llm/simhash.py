"""SimHash near-duplicates by a generalised pigeonhole search.

A text's 64-bit fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits. To find
fingerprints at most ``DISTANCE`` bits apart without comparing all of them, the
bits are dealt into parts, each with a threshold of its own: if the thresholds
sum to ``DISTANCE - parts + 1``, two near fingerprints differ in at most the
threshold's number of bits in at least one part (Qin et al., "GPH: Similarity
search in Hamming space", ICDE 2018). Correlated bits go into the same part, and
a dynamic program gives out the thresholds that make the fewest candidates.

Candidates meet in buckets of equal part values. In an ordinary bucket they are
compared pair by pair. In a crowded one (copies with small edits) they are linked
through the codes one bit away from them: two codes at most two bits apart share
such a neighbour. That costs a fixed number of rows per fingerprint, not per
pair, and finds the same links.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.arrow_text import LOWER_ASCII, chunks, utf8
from tally.operators.components import connected_components
from tally.operators.lineage import cut, numbered
from tally.sources.tables import load

BITS = 64
SHINGLE = 3
DISTANCE = 2
SEED = 42
CROWDED = 128  # members from which a bucket is cheaper to link through neighbouring codes
_STEP = 1 << 16  # shingle hashes whose bits are spread out at a time


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``."""
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _STEP):
        bits = np.unpackbits(hashes[i : i + _STEP].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprint(text: bytes) -> int:
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0] + [e + 1 for e in ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[SHINGLE - 1 :] or ends[-1:], strict=False)]
    return _majority(np.array(hashes, "<u8"))


@F.arrow_udf(T.LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The SimHash of each text as a signed 64-bit number; 0 without words."""
    out: list[int] = []
    for part in chunks(texts):
        offsets, data = utf8(part)
        data, ends = data.tobytes(), offsets.tolist()
        out += [_fingerprint(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array(out, pa.int64())


def _bit_moments(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of codes, and for each pair of bits the number of codes with both set."""

    def partial(batches):
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            code = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(code.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"i": np.arange(total.size, dtype=np.int32), "n": total.ravel()})

    sums = codes.select("code").mapInArrow(partial, "i int, n double").groupBy("i").agg(F.sum("n").alias("n"))
    moments = np.zeros((BITS + 1) ** 2)
    for i, n in sums.collect():  # (BITS + 1)^2 numbers
        moments[i] = n
    moments = moments.reshape(BITS + 1, BITS + 1)
    return int(moments[-1, -1]), moments[:BITS, :BITS]


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of about equal size, correlated bits together."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for g in range(parts):
        size = len(left) // (parts - g)
        group = [left.pop(0)]
        while len(group) < size:
            best = max(left, key=lambda b: related[b, group].sum())
            left.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def _close_chance(agree: np.ndarray) -> np.ndarray:
    """Chance that two codes differ in at most 0, 1, ... ``DISTANCE`` bits, from each bit's chance to agree."""
    exactly = np.zeros(DISTANCE + 1)
    exactly[0] = 1
    for a in agree:
        exactly = exactly * a + np.concatenate(([0], exactly[:-1])) * (1 - a)
    return np.cumsum(exactly)


def allocate(n: int, both: np.ndarray, groups: list[list[int]]) -> tuple[float, list[int]]:
    """The cheapest thresholds for ``groups`` and their cost, in rows: look-ups plus expected candidates.

    A threshold of -1 leaves a part out. ``best[s]`` is the cheapest choice for
    the parts so far whose thresholds sum to ``s``.
    """
    p = np.diag(both) / max(n, 1)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        chance = _close_chance(p[group] ** 2 + (1 - p[group]) ** 2)
        cost = {-1: 0.0}
        for t in range(DISTANCE + 1):
            lookups = 1 + sum(comb(len(group), k) for k in range(t + 1)) * (t > 0)
            cost[t] = n * lookups + n * n / 2 * chance[t]
        following: dict[int, tuple[float, list[int]]] = {}
        for s, (spent, chosen) in best.items():
            for t, c in cost.items():
                if s + t not in following or spent + c < following[s + t][0]:
                    following[s + t] = spent + c, [*chosen, t]
        best = following
    return best[DISTANCE - len(groups) + 1]


def plan_search(codes: DataFrame) -> list[tuple[list[int], int]]:
    """``(bits, threshold)`` of each part to probe, for the number of parts that costs least."""
    n, both = _bit_moments(codes)
    plans = []
    for parts in range(1, DISTANCE + 3):
        groups = group_bits(n, both, parts)
        cost, thresholds = allocate(n, both, groups)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(bits) -> int:
    """The 64-bit number with these bits set, as Spark's signed long."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _near_values(value: Column, bits: list[int], threshold: int) -> Column:
    """``array<struct<value, own>>``: a part's value, and those up to ``threshold`` bits away."""
    flips = [c for k in range(1, threshold + 1) for c in combinations(bits, k)]
    own = F.array(F.struct(value.alias("value"), F.lit(True).alias("own")))
    if not flips:
        return own
    masks = F.array(*[F.lit(_signed(c)).cast("bigint") for c in flips])
    return F.concat(own, F.transform(masks, lambda m: F.struct(value.bitwiseXOR(m).alias("value"), F.lit(False).alias("own"))))


def near_links(codes: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Edges ``(a, b)`` between distinct ``codes (code)`` that join all codes within ``DISTANCE`` bits.

    Any two such codes are connected by edges, directly or through codes that are
    themselves near; no edge joins codes further apart than ``DISTANCE``.
    """
    probes = []
    for part, (bits, threshold) in enumerate(plan_search(codes)):
        value = F.col("code").bitwiseAND(F.lit(_signed(bits)).cast("bigint"))
        rows = codes.select("code", F.explode(_near_values(value, bits, threshold)).alias("v"))
        probes.append(rows.select(F.lit(part).alias("part"), "v.value", "v.own", "code"))
    probe = probes[0]
    for more in probes[1:]:
        probe = probe.unionByName(more)
    members = F.count(F.lit(1)).alias("members")
    buckets = cut(
        probe.groupBy("part", "value").agg(members, F.max("own").alias("asked")).where("asked AND members > 1").drop("asked")
    )
    live = cut(probe.join(buckets, ["part", "value"]))
    few, many = live.where(F.col("members") <= crowded), live.where(F.col("members") > crowded)
    left = few.where("own").select("part", "value", F.col("code").alias("a"))
    right = few.select("part", "value", F.col("code").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = left.join(right, ["part", "value"]).where((F.col("a") != F.col("b")) & (apart <= DISTANCE)).select("a", "b")
    return pairs.unionByName(_links_by_neighbours(many.select("code").distinct()))


def _links_by_neighbours(codes: DataFrame) -> DataFrame:
    """Edges between codes that share a code at most one bit away: all pairs within two bits.

    At most ``BITS + 1`` codes share a neighbour, so no group is larger.
    """
    if DISTANCE != 2:
        raise ValueError("codes meet at a shared neighbour only if the distance is 2")
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed([b])).cast("bigint") for b in range(BITS)])
    around = codes.select("code", F.explode(flips).alias("flip")).select("code", F.col("code").bitwiseXOR(F.col("flip")).alias("at"))
    met = around.groupBy("at").agg(F.collect_set("code").alias("codes")).where(F.size("codes") > 1)
    return met.select(F.array_min("codes").alias("a"), F.explode("codes").alias("b")).where("a != b").distinct()


def code_components(codes: DataFrame) -> DataFrame:
    """``(code, component)`` for each distinct code that is linked with another."""
    return connected_components(near_links(codes)).toDF("code", "component")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per document row.

    ``component_id`` is the smallest doc_id reachable over links. A null or blank
    text has fingerprint zero and is linked like any other. A null doc_id is never
    the smallest; its component_id is null only if no document with an id is
    reachable. Equal fingerprints are searched once.
    """
    marked = cut(documents.select("doc_id", fingerprint("text").alias("code")))
    return _with_component(marked).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _with_component(marked: DataFrame) -> DataFrame:
    """``marked (doc_id, code)`` with ``component_id``."""
    codes = cut(marked.groupBy("code").agg(F.min("doc_id").alias("first")))
    linked = codes.join(code_components(codes.select("code")), "code", "left")
    linked = cut(linked.select("code", "first", F.coalesce("component", "code").alias("component")))
    # Written first, so that the joins below shuffle both sides and a hot code can be split.
    smallest = cut(linked.groupBy("component").agg(F.min("first").alias("component_id")))
    of_code = cut(linked.join(smallest, "component").select("code", "component_id"))
    return marked.join(of_code, "code")


def near_duplicates_from(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(load(spark, root, "documents"))


def first_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per component, columns unchanged: the one with the smallest doc_id.

    Of several rows with that id any one stays; a null id counts as the largest.
    """
    rows = numbered(docs)
    order = F.struct(F.col("item.doc_id").isNull().alias("no_id"), F.col("item.doc_id").alias("doc_id"), "row")
    marked = rows.select(fingerprint("item.text").alias("code"), order.alias("first"))
    codes = cut(marked.groupBy("code").agg(F.min("first").alias("first")))
    linked = codes.join(code_components(codes.select("code")), "code", "left")
    kept = linked.groupBy(F.coalesce("component", "code")).agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("item.*")
