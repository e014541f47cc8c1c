"""Edge lists written as raw whitespace-separated id pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.tokens import blank_tokens
from tally.sources.text import read_lines


def token_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tokens taken two at a time as ``(id, fr)``; an unpaired last token is dropped.

    Returns the input's other columns plus ``pos`` (pair index within the line,
    from 0), ``id`` and ``fr``, ids kept as text exactly as written.
    """
    toks = blank_tokens(line_col)
    pairs = F.when(
        F.size(toks) >= 2,
        F.transform(
            F.sequence(F.lit(0), (F.floor(F.size(toks) / 2) - 1).cast("int")),
            lambda i: F.struct(
                i.alias("pos"),
                F.get(toks, i * 2).alias("id"),
                F.get(toks, i * 2 + 1).alias("fr"),
            ),
        ),
    )
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, F.inline(pairs))


def read_token_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of whitespace-separated id pairs as ``(id: string, fr: string)``."""
    return token_pairs(read_lines(spark, path)).select("id", "fr")
