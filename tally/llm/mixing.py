"""Mix sources to target weights by hash thresholds.

Each source has a word budget. Every document has a hash, and a source's budget
is met by taking the documents whose hash lies under a threshold, which needs no
sort: words are summed by source and hash bucket, the running sum shows in which
bucket the budget runs out, and only that bucket is split again by the next bits
of the hash. A budget above the source's size takes every document once and
those under the threshold once more, so the thresholds of the passes are nested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.names import unused
from tally.operators.lineage import cut
from tally.sources.tables import load

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2

BITS = 12  # hash bits that each level of buckets looks at
LEVELS = 4
TOP = 1 << (BITS * LEVELS)


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks and ASCII line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def place(*columns: Column) -> Column:
    """A document's place in ``[0, TOP)``, from a hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code point order (null last) take ``weights`` in turn and share
    ``share`` times all words. No target passes ``max_copies`` times its source's
    size: the excess goes to the others by weight. That is one water level L with
    ``target = min(cap, L * weight)``, found from running sums over the sources in
    the order in which they fill up. The windows span all sources, a table with
    one row for each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.row_number().over(by_name) - 1) % len(weights) + 1,
    )
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_copies))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    levels = caps.withColumn("level", (budget - before) / open_weight)
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def thresholds(
    measured: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """``(source, source_size, target, passes, threshold)``, one row per source.

    ``measured`` has one row ``(source, size, place)`` per document. A document is
    taken ``passes`` times, and once more if its place is under ``threshold``.
    Documents of equal place are taken or left together.
    """
    first = F.shiftright("place", BITS * (LEVELS - 1))
    buckets = cut(measured.groupBy("source", first.alias("bucket")).agg(F.sum("size").alias("words")))
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = source_targets(sizes, weights, share, max_copies).withColumn("passes", passes.cast("int"))
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    # `low` is the lower end of the bucket in which the budget runs out, `rest` what is left of it there.
    found = cut(found.withColumn("rest", rest).withColumn("low", F.lit(0).cast("bigint")))
    for level in range(1, LEVELS + 1):
        width = 1 << (BITS * (LEVELS - level))
        if level > 1:
            inside = found.where("rest > 0").select(F.col("source").alias("of"), "low")
            at = F.col("place").between(F.col("low"), F.col("low") + width * (1 << BITS) - 1)
            buckets = (
                measured.join(inside, F.col("source").eqNullSafe(F.col("of")) & at)
                .groupBy("source", F.shiftright(F.col("place") - F.col("low"), BITS * (LEVELS - level)).alias("bucket"))
                .agg(F.sum("size").alias("words"))
            )
        found = cut(_boundary(found, buckets, width))
    # What is left inside one place: take it if that comes nearer to the target.
    whole = F.col("low") + F.when(2 * F.col("rest") > F.col("last"), 1).otherwise(0)
    return found.select("source", "source_size", "target", "passes", whole.alias("threshold"))


def _boundary(found: DataFrame, buckets: DataFrame, width: int) -> DataFrame:
    """Move each source's ``low`` and ``rest`` to the bucket in which its budget runs out."""
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    sums = buckets.withColumn("upto", running).select(F.col("source").alias("of"), "bucket", "words", "upto")
    # At most one row per source: the first bucket whose running sum passes the rest.
    hit = (
        found.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("upto") > F.col("rest")) & (F.col("rest") > 0))
        .groupBy("source")
        .agg(F.min(F.struct("bucket", "words", "upto")).alias("b"))
        .select(F.col("source").alias("of"), "b")
    )
    moved = found.join(hit, F.col("source").eqNullSafe(F.col("of")), "left")
    return moved.select(
        "source", "source_size", "target", "passes",
        F.when(F.col("b").isNull(), F.col("rest")).otherwise(F.col("rest") - F.col("b.upto") + F.col("b.words")).alias("rest"),
        (F.col("low") + F.coalesce(F.col("b.bucket"), F.lit(0)) * width).alias("low"),
        F.coalesce(F.col("b.words"), F.lit(0)).alias("last"),
    )


def copies(plan_passes: Column, plan_threshold: Column, at: Column) -> Column:
    """How often the mix takes a document at place ``at``."""
    return plan_passes + F.when(at < plan_threshold, 1).otherwise(0)


def source_mix(documents: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``, one row per document row.

    ``taken`` counts the words that the mix takes from the document, repeats
    included. A null text has no words; a null source is a source of its own. The
    place comes from doc_id and text, so reruns agree and repeated rows share a fate.
    """
    measured = cut(
        documents.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), place(F.col("doc_id"), F.col("text")).alias("place")
        )
    )
    plan = thresholds(measured).withColumnRenamed("source", "of")
    return measured.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies(F.col("passes"), F.col("threshold"), F.col("place"))).alias("taken"),
    )


def source_mix_from(spark: SparkSession, root: str) -> DataFrame:
    return source_mix(load(spark, root, "documents"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    at = place(F.col("doc_id"), F.col("text"))
    measured = cut(docs.select("source", word_count(F.col("text")).alias("size"), at.alias("place")))
    plan, copy = unused(docs.columns, "plan"), unused(docs.columns, "copy")
    plans = thresholds(measured).select(F.struct("source", "passes", "threshold").alias(plan))
    times = copies(F.col(f"{plan}.passes"), F.col(f"{plan}.threshold"), at)
    taken = docs.join(plans, docs["source"].eqNullSafe(F.col(f"{plan}.source")))
    return taken.withColumn(copy, F.explode(F.array_repeat(F.lit(1), times))).drop(plan, copy)
