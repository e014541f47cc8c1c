"""Strongly connected components of a directed graph.

Every node learns the smallest node that reaches it and the smallest node that it
reaches. Where the two are the same node, it lies on a cycle with that node and is
settled. Nodes of one component always learn the same pair, so an edge between
different pairs is in no cycle and is dropped. The smallest node of every piece that
is left settles its component, so each pass goes on with less.

Learning takes as many rounds as the longest useful path; only nodes that learned
something new speak in the next round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.lineage import Rounds


def _smallest_source(rounds: Rounds, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node from which ``edges (src, dst)`` lead to each node, itself included."""
    labels = news = nodes.select("node", F.col("node").alias("label"))
    while True:
        heard = edges.join(news.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("heard"))
        news = rounds.save(heard.join(labels, "node").where("heard < label").select("node", F.col("heard").alias("label")))
        if news.isEmpty():
            return labels
        update = news.withColumnRenamed("label", "new")
        labels = rounds.save(labels.join(update, "node", "left").select("node", F.coalesce("new", "label").alias("label")))


def strong_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node on an edge ``(src, dst)``; ``component`` is its smallest node.

    Edges with a null end are left out, repeated ones and loops change nothing.
    """
    rounds = Rounds(edges.sparkSession)
    known = edges.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst")
    everyone = rounds.save(known.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
    left = rounds.save(known.where("src != dst").distinct())
    settled = []
    while not left.isEmpty():
        nodes = rounds.save(left.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
        before = _smallest_source(rounds, left, nodes)
        after = _smallest_source(rounds, left.select(F.col("dst").alias("src"), F.col("src").alias("dst")), nodes)
        pairs = rounds.save(before.join(after.withColumnRenamed("label", "after"), "node"))
        settled.append(pairs.where("label = after").select("node", F.col("label").alias("component")))
        open_pairs = pairs.where("label != after").select("node", F.struct("label", "after").alias("pair"))
        left = rounds.save(
            left.join(open_pairs.toDF("src", "p"), "src").join(open_pairs.toDF("dst", "q"), "dst").where("p = q").select("src", "dst")
        )
    if not settled:
        return everyone.select("node", F.col("node").alias("component"))
    found = reduce(DataFrame.unionByName, settled)
    return everyone.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
