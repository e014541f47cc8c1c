"""Document quality by a regularised quadratic discriminant.

A text becomes a short vector of statistics (shares of character kinds, word
shape, repetition), each transformed to be roughly normal. Every class gets its
own mean and covariance; the covariance is shrunk towards the pooled one and
its diagonal, so classes with few rows stay invertible. A score is the logistic
of the difference of the two log densities, whose Mahalanobis terms use Cholesky
factors computed once per model.

Fitting sums the sufficient statistics of every labelled row inside Spark, so
nothing but the sums (a few hundred numbers) reaches the driver.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.arrow_text import chunks, utf8
from tally.sources.tables import load

FEATURES = (
    "log_bytes", "upper", "digit", "plain_punctuation", "odd_punctuation", "breaks",
    "word_length", "odd_runs", "capitals_inside", "compressed", "distinct_bytes",
)
THRESHOLD = 0.3

# Byte kinds: 0 lower-case or non-ASCII letter, 1 A-Z, 2 digit, 3 . , ' - ; : ? ( ) ", 4 other
# punctuation and controls, 5 blank, 6 line break.
_KIND = np.full(256, 4, np.uint8)
_KIND[0x61:0x7B] = 0
_KIND[0x80:] = 0
_KIND[0x41:0x5B] = 1
_KIND[0x30:0x3A] = 2
_KIND[np.frombuffer(b".,'-;:?()\"", np.uint8)] = 3
_KIND[[0x20, 0x09]] = 5
_KIND[[0x0A, 0x0D, 0x0B, 0x0C]] = 6


def _statistics(texts: pa.Array) -> np.ndarray:
    offsets, data = utf8(texts)
    n = np.diff(offsets)
    out = np.zeros((len(n), len(FEATURES)))
    kind = _KIND[data]
    before = np.empty_like(kind)
    before[1:] = kind[:-1]
    before[offsets[:-1][n > 0]] = 5

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[offsets[1:]] - total[offsets[:-1]]

    blank = kind >= 5
    words = count(~blank & (before >= 5))
    solid = n - count(blank)

    def share(part: np.ndarray, of: np.ndarray, prior: float) -> np.ndarray:
        # A weak prior keeps very short texts near an ordinary text's share; the
        # square root evens out the variance of a proportion.
        return np.sqrt((part + 40 * prior) / (of + 40))

    repeats = np.empty((len(n), 2))
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        text = data[a:b]
        repeats[i] = len(zlib.compress(text, 1)), np.count_nonzero(np.bincount(text, minlength=256))
    out[:, 0] = np.log1p(n)
    out[:, 1] = share(count(kind == 1), solid, 0.03)
    out[:, 2] = share(count(kind == 2), solid, 0.0)
    out[:, 3] = share(count(kind == 3), solid, 0.03)
    out[:, 4] = share(count(kind == 4), solid, 0.0)
    out[:, 5] = share(count(kind == 6), n, 0.005)
    out[:, 6] = np.log((solid + 40 * 5.0) / (words + 40))
    out[:, 7] = share(count((kind == 4) & (before != 4)), words, 0.0)
    out[:, 8] = share(count((kind == 1) & (before < 5)), solid, 0.0)
    # Compressed size against what prose of that length needs, about 0.45 n + 40.
    out[:, 9] = np.log((repeats[:, 0] + 100) / (0.45 * n + 140))
    out[:, 10] = np.log((repeats[:, 1] + 10) / (np.minimum(n, 60) + 10))
    return out


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics(text: pa.Array) -> pa.Array:
    """The feature vector of each text; a null counts as empty."""
    found = [_statistics(part) for part in chunks(text)]
    flat = np.concatenate(found).ravel() if found else np.zeros(0)
    ends = np.arange(0, len(flat) + 1, len(FEATURES), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor, half log determinant."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    half_log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        density = []
        for c in (0, 1):
            z = (x - self.mean[c]) @ self.whiten[c].T
            density.append(self.log_prior[c] - 0.5 * (z * z).sum(axis=1) - self.half_log_det[c])
        gap = np.clip(density[0] - density[1], -700, 700)
        return 1 / (1 + np.exp(gap))


def _class_sums(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per label: row count, sum of x, sum of x x^T over rows ``(label, x)``."""
    d = len(FEATURES)

    def partial(batches):
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            x = batch.column("x").flatten().to_numpy().reshape(-1, d)
            for label in np.unique(labels):
                own = x[labels == label]
                sums = np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
                yield pa.RecordBatch.from_pydict(
                    {"label": np.full(len(sums), label, np.int32),
                     "i": np.arange(len(sums), dtype=np.int32), "v": sums}
                )

    sums = rows.mapInArrow(partial, "label int, i int, v double").groupBy("label", "i").agg(F.sum("v").alias("v"))
    out: dict[int, np.ndarray] = {}
    for label, i, v in sums.collect():  # 2 * (1 + d + d * d) numbers
        out.setdefault(label, np.zeros(1 + d + d * d))[i] = v
    return {k: (v[0], v[1 : d + 1], v[d + 1 :].reshape(d, d)) for k, v in out.items()}


def solve(sums: dict, shrink: float = 0.2, ridge: float = 1e-3) -> Discriminant:
    """The model for the classes' sums.

    ``shrink`` is the weight of the pooled covariance in each class's own, ``ridge``
    the part of the pooled variances added to the diagonal. A class without rows
    gets the other's mean and covariance, so every score is then the prior.
    """
    d = len(FEATURES)
    total = sum((s[0] for s in sums.values()), 0.0)
    if not total:
        return Discriminant(np.log([0.5, 0.5]), np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2))
    own = {k: (s / n, ss / n - np.outer(s / n, s / n)) for k, (n, s, ss) in sums.items()}
    pooled = sum(sums[k][0] * cov for k, (_, cov) in own.items()) / total
    spread = np.diag(np.diag(pooled) * ridge + 1e-6)
    means, whiten, dets = [], [], []
    for c in (0, 1):
        mean, cov = own.get(c) or own[1 - c]
        factor = np.linalg.cholesky((1 - shrink) * cov + shrink * pooled + spread)
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        dets.append(np.log(np.diag(factor)).sum())
    counts = np.array([sums[c][0] if c in sums else 0.0 for c in (0, 1)])
    return Discriminant(np.log((counts + 1) / (total + 2)), np.array(means), np.array(whiten), np.array(dets))


def score(model: Discriminant, text: Column) -> Column:
    """Column with the probability that ``text`` is of good quality."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        found = [model.score(_statistics(part)) for part in chunks(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return run(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(x, label)`` of labelled documents outside the held-out fifth.

    Only the short vectors are shuffled, never the texts. A document with several
    label rows counts once per row.
    """
    docs = documents.select(F.col("doc_id").alias("id"), F.col("text").alias("body"))
    marks = labels.select(F.col("doc_id").alias("marked"), F.col("quality").cast("int").alias("label"))
    marks = marks.where(F.col("label").isin(0, 1))
    return (
        docs.where(~held_out(F.col("id")) & F.col("id").isNotNull())
        .select("id", statistics("body").alias("x"))
        .join(marks, F.col("id") == F.col("marked"))
        .select("label", "x")
    )


def fit_documents(documents: DataFrame, labels: DataFrame) -> Discriminant:
    """A model fitted on every labelled document outside the held-out fifth."""
    return solve(_class_sums(training_rows(documents, labels)))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per document row.

    Null and empty texts are scored from their (zero) statistics. A null doc_id
    counts as not held out and never trains.
    """
    model = fit_documents(documents, labels)
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores_from(spark: SparkSession, root: str) -> DataFrame:
    return quality_scores(load(spark, root, "documents"), load(spark, root, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score reaches the threshold, all columns unchanged."""
    model = fit_documents(docs, labels)
    return docs.where(score(model, docs["text"]) >= THRESHOLD)
