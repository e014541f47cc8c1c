"""Global and per-group top-k with explicit, total tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, n: int, order: Sequence[Column], rank_col: str | None = None
) -> DataFrame:
    """The first ``n`` rows under ``order`` (which must be a total order).

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own
    top ``n`` and only those reach the final merge, so nothing is fully sorted.
    The optional rank is numbered over the at most ``n`` surviving rows.
    """
    top = df.orderBy(*order).limit(n)
    if rank_col is None:
        return top
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns).orderBy(rank_col)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Up to ``k`` rows per group, ranked 1..k without gaps under ``order``.

    The ``row_number() <= k`` filter lets Spark insert a partial WindowGroupLimit
    before the shuffle, so each map task forwards at most ``k`` rows per group and
    a hot group never ships all of its rows to one reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
