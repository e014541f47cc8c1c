"""Connected components by contraction.

Every round each node picks the smallest node among itself and its neighbours
under a new random order, and every edge is redrawn between the picked nodes.
The graph shrinks by a constant factor per round on average (Boegeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020), so the number of
rounds grows with the logarithm of its size and not with its diameter. The first
round uses the plain order of the ids, which settles stars around a small id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.lineage import Rounds


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node on an edge ``(a, b)`` between two different nodes.

    ``component`` is the smallest node reachable. Direction, repeated edges and
    edges with a null end make no difference.

    The picks of a round are written before they are joined, so Spark shuffles
    both sides of these joins and can split a node with many edges.
    """
    rounds = Rounds(edges.sparkSession)
    a, b = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    pairs = rounds.save(edges.where("a IS NOT NULL AND b IS NOT NULL AND a != b").select(a, b).distinct())
    picks = []
    while not pairs.isEmpty():
        seed = len(picks)

        def rank(c: str, seed: int = seed):
            order = F.xxhash64(c, F.lit(seed)) if seed else F.lit(0)
            return F.struct(order.alias("order"), F.col(c).alias("id"))

        ends = pairs.select("a", rank("b").alias("r")).unionByName(pairs.select(F.col("b").alias("a"), rank("a").alias("r")))
        nearest = ends.groupBy("a").agg(F.min("r").alias("r"))
        pick = rounds.save(nearest.select(F.col("a").alias("node"), F.least("r", rank("a"))["id"].alias("pick")))
        picks.append(pick)
        redrawn = pairs.join(pick.toDF("a", "pa"), "a").join(pick.toDF("b", "pb"), "b").where("pa != pb")
        last, pairs = pairs, rounds.save(redrawn.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
        rounds.release(last)
    if not picks:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back: a node's representative is that of the node it picked.
    found = picks[-1]
    for pick in reversed(picks[:-1]):
        later = found.toDF("pick", "final")
        found = rounds.save(pick.join(later, "pick", "left").select("node", F.coalesce("final", "pick").alias("pick")))
    smallest = rounds.save(found.groupBy("pick").agg(F.min("node").alias("component")))
    return found.join(smallest, "pick").select("node", "component")
