"""Co-occurrence of tokens within a line.

The count of an ordered pair ``(w, u)`` within one line is ``c_w * c_u``, the
product of the two tokens' occurrence counts. Per-line ``(token, count)`` entries
instead of raw positions give the same sums from ``d^2`` pairs instead of ``n^2``
for a line of ``n`` tokens with ``d`` distinct ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.pair_cells import unordered_pairs
from tally.operators.parallel import spread


def token_counts(tokens: Column) -> Column:
    """``array<struct<token: string, n: bigint>>``: each distinct token and its count."""
    return F.transform(
        F.array_distinct(tokens),
        lambda t: F.struct(
            t.alias("token"),
            F.size(F.filter(tokens, lambda x: x == t)).cast("bigint").alias("n"),
        ),
    )


def line_entries(lines: DataFrame, tokens: Column) -> DataFrame:
    """Lines with two or more tokens as ``(tc, len)``, spread for parallel pair generation."""
    toks = lines.select(tokens.alias("toks")).where(F.size("toks") > 1)
    toks = spread(toks)
    return toks.select(
        token_counts(F.col("toks")).alias("tc"), F.size("toks").cast("bigint").alias("len")
    )


def explode_entries(entries: DataFrame, *keep: str) -> DataFrame:
    """One row ``a`` per (line, distinct token).

    ``explode_outer`` plus an explicit filter keeps the optimizer from inferring
    a ``size(tc) > 0`` filter and pushing it, with the whole token-count
    expression, below the repartition, where it would be evaluated twice and
    before the work is spread.
    """
    return entries.select(F.explode_outer("tc").alias("a"), *keep).where(
        F.col("a").isNotNull()
    )


def pair_counts(entries: DataFrame, listed: bool = False) -> DataFrame:
    """``(word, neighbor, count)`` summed over all lines.

    The count is the same in both directions, so each two words are counted once.
    With ``listed``, ``neighbor`` and ``count`` are arrays. A word then has a few rows,
    and each of its neighbors stands in one of them.
    """
    items = F.transform("tc", lambda t: F.struct(t["token"].alias("item"), t["n"].alias("n")))
    groups = entries.select(items.alias("items"))
    if listed:
        return unordered_pairs(groups, listed=True).toDF("word", "neighbor", "count")
    return both_ways(unordered_pairs(groups))


def marginal_pair_counts(entries: DataFrame, marginals: DataFrame) -> DataFrame:
    """``(word, neighbor, marginal, count)``: the pair counts with each word's value from ``marginals``.

    The value joins the words of the lines, which are far fewer than the pairs.
    ``entries`` needs a column ``row`` that numbers its lines.
    """
    words = entries.select("row", F.explode("tc").alias("t")).select("row", F.col("t.token").alias("word"), "t.n")
    item = F.struct(F.col("word").alias("item"), "n", "marginal")
    lines = words.join(marginals, "word").groupBy("row").agg(F.collect_list(item).alias("items"))
    return both_ways(unordered_pairs(lines, "marginal"), "marginal")


def both_ways(pairs: DataFrame, *carried: str) -> DataFrame:
    """``(word, neighbor, ..., count)``: each of the unordered ``pairs`` from either side."""

    def way(word: str, neighbor: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(neighbor).alias("neighbor"), *[F.col(f"{c}_{word}").alias(c) for c in carried])

    return pairs.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("way"), "count").select("way.*", "count")


def word_marginals(entries: DataFrame, weight: str) -> DataFrame:
    """Per word, the sum over lines of ``c_w * line length`` (``weight='len'``)
    or of ``c_w * (line length - c_w)``, its total pair count (``weight='pairs'``)."""
    e = explode_entries(entries, "len")
    if weight == "len":
        w = F.col("a.n") * F.col("len")
    elif weight == "pairs":
        w = F.col("a.n") * (F.col("len") - F.col("a.n"))
    else:
        raise ValueError(f"unknown weight {weight!r}")
    return e.groupBy(F.col("a.token").alias("word")).agg(F.sum(w).alias("marginal"))
