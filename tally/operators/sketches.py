"""Bounded-memory summaries.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``capacity`` counters
per partition (Agarwal et al., "Mergeable Summaries", PODS 2012). A summary
under-counts any item by at most its total decrement ``D``, and summaries merge
by adding counters and decrements. So with ``est = merged count + D``:
``true count <= est <= true count + D`` and ``D <= N / (capacity + 1)`` for
``N`` items. Only the summaries, at most ``capacity`` rows per partition, are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, n bigint"


def _summarise(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        decrement = 0
        for batch in batches:
            counts = batch["item"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Subtract the (capacity + 1)-th largest count and keep the top
                # `capacity` counters, zeros included, so ties at the cut never
                # empty the summary.
                cut = int(counters.nlargest(capacity + 1).iloc[-1])
                decrement += cut
                counters = counters.sort_index().nlargest(capacity) - cut
        out = pd.DataFrame({"item": counters.index.astype(object), "n": counters.values})
        # The partition's total decrement travels on one row with a NULL item.
        slack = pd.DataFrame({"item": [None], "n": [decrement]})
        yield pd.concat([out, slack], ignore_index=True)

    return run


def heavy_hitters(items: DataFrame, n: int, capacity: int) -> DataFrame:
    """The ``n`` items with the largest upper-bound estimates: ``(item, est)``.

    ``items`` has one string column ``item``; NULL items are ignored.
    Estimates never under-count and over-count by at most ``N / (capacity + 1)``.
    """
    summaries = (
        items.where(F.col("item").isNotNull())
        .mapInPandas(_summarise(capacity), SUMMARY_SCHEMA)
        .groupBy("item")
        .agg(F.sum("n").alias("n"))
    )
    # The slack row (NULL item) sorts first, then the n largest counters; the
    # global decrement is spread onto those at most n + 1 rows.
    top = summaries.orderBy(
        F.col("item").isNull().desc(), F.col("n").desc(), F.col("item").asc()
    ).limit(n + 1)
    slack = F.max(F.when(F.col("item").isNull(), F.col("n"))).over(Window.partitionBy())
    return (
        top.withColumn("est", F.col("n") + F.coalesce(slack, F.lit(0)))
        .where(F.col("item").isNotNull())
        .select("item", "est")
    )
