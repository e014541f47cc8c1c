"""Exact duplicates by skew-safe combining.

Texts are grouped by digest and full content, so a clash of digests never joins
two different texts. Only documents whose digest occurs again can have a copy;
the rest never leave their task. Copies are combined in three steps: each task
first merges the ones it holds, then tasks of the same salt merge theirs, then the
few winners of the salts are merged into one per text. However many copies a text
has, no task sees more than one row of it from each task before. The texts end
there: what follows joins ids and digests.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.lineage import Rounds
from tally.sources.tables import load

SALTS = 32
BROADCAST_DIGESTS = 1_000_000  # about 100 MB in memory; beyond it both sides are shuffled

EXACT_DUPLICATES_SQL = """
WITH t AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; a null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for each row of ``documents``.

    Texts are equal when they are the same after lower-casing A-Z; a null text is
    an empty one. ``kept`` marks one row of each group, that with the largest
    doc_id: a null doc_id is the smallest, and of rows with equal doc_ids one stays.
    Other columns are ignored.
    """
    rounds = Rounds(documents.sparkSession)
    texts = documents.select("doc_id", lower_ascii(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    number = F.monotonically_increasing_id().alias("row")
    rows = rounds.save(texts.select(number, "doc_id", "digest"))
    repeated = rounds.save(_repeated(rows, "digest"))
    groups = rounds.save(_combined(_among(texts, repeated)).drop("text").join(repeated, "digest"))
    clashing = rounds.save(groups.groupBy("digest").count().where("count > 1").select("digest"))
    if clashing.isEmpty():
        return _members(rows, groups, "digest")
    # Different texts share a digest: only there the text itself decides who belongs together.
    apart = rounds.save(_among(texts, clashing).select(number, "doc_id", "digest", "text"))
    copies = _combined(apart).join(rounds.save(_repeated(apart, "digest", "text")), ["digest", "text"])
    others = _members(rows.join(clashing, "digest", "left_anti"), groups.join(clashing, "digest", "left_anti"), "digest")
    return others.unionByName(_members(apart, copies, "digest", "text"))


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """``(keys, keep_row)`` for keys of more than one row, with one row of the largest doc_id.

    Rows of equal doc_ids leave a choice, so the result must be written before use.
    """
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    counted = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.max_by("row", order).alias("keep_row"))
    return counted.where("n > 1").drop("n")


def _among(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of ``digests``, a written table that is broadcast while it is small."""
    small = digests.count() <= BROADCAST_DIGESTS
    return texts.join(F.broadcast(digests) if small else digests, "digest", "left_semi")


def _combined(copies: DataFrame) -> DataFrame:
    """``(digest, text, keep_id, group_size)``: one row per distinct text.

    Grouping by the text compares it in full: in each task before anything is
    shuffled, then among the tasks of a salt, then among the salts.
    """
    salted = copies.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    winners = salted.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    return winners.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))


def _members(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Every row with its group; a row without one is a group of its own."""
    alone = F.col("keep_row").isNull()
    return rows.join(groups, list(keys), "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "digest",
    )


def exact_duplicates_from(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents, with the SHA-256 of each normalised text."""
    return exact_duplicates(load(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")
