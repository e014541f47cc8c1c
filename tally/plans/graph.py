"""Follower-graph jobs over an edge list ``(id, fr)``, where a row means ``fr`` follows ``id``.

Counting jobs follow a fixed NULL rule: rows with a NULL ``fr`` are dropped
first, and each job names the column it counts, so a NULL ``id`` can form a
group of its own. Path jobs join the edge list with itself on the middle user;
the hot middle users (a few accounts followed by a large share of all users)
are split by adaptive skew-join handling rather than sent whole to one task.
Iterative jobs (PageRank, components, distances) checkpoint every round to the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.render import delimited
from tally.operators.communities import communities
from tally.operators.components import connected_components
from tally.operators.core_numbers import core_numbers
from tally.operators.lineage import cut
from tally.operators.pair_cells import crossed_pairs, crossed_sizes, most_crossed, unordered_pairs
from tally.operators.pair_counts import most_alike
from tally.operators.ranking import top_k_per_group, top_n
from tally.operators.skew import ROWS_PER_SLICE, SLICE, SLICES, fan_out, sliced
from tally.operators.strong_components import strong_components
from tally.sources.edges import token_pairs
from tally.sources.tables import load

# ---------------------------------------------------------------- counts


def _with_follower(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("fr").isNotNull())


def follower_counts(edges: DataFrame) -> DataFrame:
    """``(id, followers)``: rows per ``id`` after dropping NULL ``fr``; duplicates count."""
    return _with_follower(edges).groupBy("id").agg(F.count("fr").alias("followers"))


def following_counts(edges: DataFrame) -> DataFrame:
    """``(fr, following)``: rows per ``fr`` with a non-NULL ``id``."""
    return _with_follower(edges).groupBy("fr").agg(F.count("id").alias("following"))


def follower_outliers(edges: DataFrame, threshold: int = 3) -> DataFrame:
    """``(id, followers)`` for users with strictly more than ``threshold`` followers.

    The count is of non-NULL ``id`` values, so the NULL group counts 0 and never passes.
    """
    counts = _with_follower(edges).groupBy("id").agg(F.count("id").alias("followers"))
    return counts.where(F.col("followers") > threshold)


def follower_counts_lines(edges: DataFrame) -> DataFrame:
    """``(line)``: ``id<TAB>followers``, a NULL id written as an empty field."""
    counts = follower_counts(edges)
    return counts.select(delimited(["id", "followers"]).alias("line"))


def clean_edges(edges: DataFrame) -> DataFrame:
    """``(id, fr)``: distinct edges with both ends present and no self-loops."""
    return (
        edges.where(F.col("id").isNotNull() & F.col("fr").isNotNull() & (F.col("id") != F.col("fr")))
        .select("id", "fr")
        .distinct()
    )


def follower_degree_histogram(edges: DataFrame) -> DataFrame:
    """``(followers, users)``: how many users have each follower count."""
    both = edges.where(F.col("id").isNotNull() & F.col("fr").isNotNull())
    counts = both.groupBy("id").agg(F.count(F.lit(1)).alias("followers"))
    return counts.groupBy("followers").agg(F.count(F.lit(1)).alias("users"))


def top_followed_users(edges: DataFrame, n: int = 20) -> DataFrame:
    """``(rank, id, followers)``: the ``n`` most followed users, ties by id."""
    both = edges.where(F.col("id").isNotNull() & F.col("fr").isNotNull())
    counts = both.groupBy("id").agg(F.count(F.lit(1)).alias("followers"))
    ranked = top_n(counts, n, [F.col("followers").desc(), F.col("id").asc()], "rank")
    return ranked.select("rank", "id", "followers")


def mutual_follows(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b)``, ``user_a < user_b``, for pairs following each other.

    Each edge is keyed by its unordered pair and tagged with its direction; one
    aggregation finds pairs seen in both directions, with no self-join.
    """
    both = edges.where(F.col("id").isNotNull() & F.col("fr").isNotNull() & (F.col("id") != F.col("fr")))
    keyed = both.select(
        F.least("id", "fr").alias("user_a"),
        F.greatest("id", "fr").alias("user_b"),
        (F.col("id") < F.col("fr")).alias("forward"),
    )
    dirs = keyed.groupBy("user_a", "user_b").agg(
        F.bool_or("forward").alias("f"), F.bool_or(~F.col("forward")).alias("b")
    )
    return dirs.where(F.col("f") & F.col("b")).select("user_a", "user_b")


def follower_reciprocity(edges: DataFrame) -> DataFrame:
    """``(user, followers, followed_back, share)``: per followed user, its distinct
    followers (both ends present, no self-loops), how many of them it follows
    back, and that share. Mutual pairs come from one aggregation over unordered
    pairs, as in :func:`mutual_follows`, with no self-join."""
    e = clean_edges(edges)
    followers = e.groupBy(F.col("id").alias("user")).agg(F.count(F.lit(1)).alias("followers"))
    mutual = mutual_follows(e).select(F.explode(F.array("user_a", "user_b")).alias("user"))
    back = mutual.groupBy("user").agg(F.count(F.lit(1)).alias("followed_back"))
    joined = followers.join(back, "user", "left").select(
        "user", "followers", F.coalesce("followed_back", F.lit(0)).cast("bigint").alias("followed_back")
    )
    return joined.withColumn("share", F.col("followed_back").cast("double") / F.col("followers"))


def approx_distinct_followers(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(id, followers)``: estimated distinct followers per user.

    One HyperLogLog sketch per user (relative standard error about 0.8% at the
    default ``lg_k``); small users stay in exact list mode, large ones are capped
    at ``2^lg_k`` registers, so memory per user is bounded.
    """
    both = edges.where(F.col("id").isNotNull() & F.col("fr").isNotNull())
    return both.groupBy("id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fr", lg_k)).cast("double").alias("followers")
    )


# ---------------------------------------------------------------- paths


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` for every pair of edge occurrences ``(a, b)``, ``(b, c)``.

    Repeated edges give repeated rows and ``src = dst`` is kept, so the result is
    a multiset of ``sum_m out(m) * in(m)`` rows. Works for any id type.
    """
    first = edges.select(F.col("id").alias("src"), F.col("fr").alias("mid"))
    second = edges.select(F.col("id").alias("mid"), F.col("fr").alias("dst"))
    return first.join(second, "mid").select("src", "dst")


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """``(src, dst)``: distinct users linked by a two-step path, round trips excluded.

    Edges are de-duplicated before the join (the result cannot change), which
    shrinks the join output by the square of the repeat factor. The pairs are formed
    in the tasks that drop the repeated ones (see :mod:`tally.operators.pair_cells`).
    """
    e = _with_follower(edges).where(F.col("id").isNotNull()).select("id", "fr").distinct()
    return crossed_pairs(*_hops(e)).toDF("src", "dst")


def two_hop_reach_size(edges: DataFrame) -> DataFrame:
    """``(src, reach)``: distinct users reachable in two steps."""
    e = _with_follower(edges).where(F.col("id").isNotNull()).select("id", "fr").distinct()
    return crossed_sizes(*_hops(e)).toDF("src", "reach")


def _hops(e: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first and the second step of the two-step paths over ``e``, by the user between them."""
    return e.select(F.col("fr").alias("key"), F.col("id").alias("a")), e.select(F.col("id").alias("key"), F.col("fr").alias("b"))


def approx_two_hop_reach_size(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(src, reach)`` estimated without materialising the two-hop pairs.

    Each middle user ``b`` gets one sketch of its followers; each edge ``(a, b)``
    carries that sketch to ``a``, where the sketches are unioned. The output of
    the join is one row per edge, not one per path. A user reaches itself
    exactly when it has a mutual edge, which an exact semi join detects and
    subtracts.
    """
    e = _with_follower(edges).where(F.col("id").isNotNull()).select("id", "fr").distinct()
    sketches = e.groupBy(F.col("id").alias("mid")).agg(
        F.hll_sketch_agg("fr", lg_k).alias("sketch")
    )
    first = e.select(F.col("id").alias("src"), F.col("fr").alias("mid"))
    unions = (
        first.join(sketches, "mid")
        .groupBy("src")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("est"))
    )
    back = e.select(F.col("fr").alias("src"), F.col("id").alias("other"))
    fwd = e.select(F.col("id").alias("src"), F.col("fr").alias("other"))
    self_reach = fwd.join(back, ["src", "other"], "left_semi").select("src").distinct()
    flagged = unions.join(
        self_reach.withColumn("round_trip", F.lit(1)), "src", "left"
    )
    reach = F.col("est") - F.coalesce(F.col("round_trip"), F.lit(0))
    return flagged.select("src", reach.cast("double").alias("reach")).where(F.col("reach") >= 0.5)


def follow_recommendations(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(user, rank, candidate, common)``: up to ``k`` accounts followed by the
    accounts ``user`` follows, not ``user`` itself nor already followed, ranked
    by the number of distinct intermediaries, ties by candidate."""
    e = clean_edges(edges)
    # Far more users follow an account than it follows itself, so the users take the side of the longer lists.
    already = e.select(F.col("id").alias("a"), F.col("fr").alias("b"))
    fresh = most_crossed(*_hops(e), already, k).toDF("user", "candidate", "common")
    ranked = top_k_per_group(
        fresh, ["user"], [F.col("common").desc(), F.col("candidate").asc()], k
    )
    return ranked.select("user", "rank", "candidate", "common")


def follow_triangles(edges: DataFrame) -> DataFrame:
    """``(triangles)``: triangles of the simple undirected graph.

    Edges are oriented from the lower to the higher ``(degree, id)``; each
    triangle is then found once, at its lowest vertex, by joining that vertex's
    out-edges with themselves. The orientation bounds every out-degree by
    ``sqrt(2m)``, so a hub contributes only its few out-edges, and the wedge join
    is a join that adaptive execution can split, not a per-vertex gather.
    """
    both = edges.where(F.col("id").isNotNull() & F.col("fr").isNotNull() & (F.col("id") != F.col("fr")))
    und = both.select(
        F.least("id", "fr").alias("u"), F.greatest("id", "fr").alias("v")
    ).distinct()
    deg = cut(
        und.select(F.explode(F.array("u", "v")).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("deg"))
    )
    du = deg.select(F.col("node").alias("u"), F.col("deg").alias("du"))
    dv = deg.select(F.col("node").alias("v"), F.col("deg").alias("dv"))
    lower_u = F.struct("du", "u") < F.struct("dv", "v")
    oriented = und.join(du, "u").join(dv, "v").select(
        F.when(lower_u, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(lower_u, F.col("v")).otherwise(F.col("u")).alias("dst"),
    )
    x = oriented.select("src", F.col("dst").alias("p"))
    y = oriented.select("src", F.col("dst").alias("q"))
    wedges = x.join(y, "src").where(F.col("p") < F.col("q")).select(
        F.col("p").alias("u"), F.col("q").alias("v")
    )
    closed = wedges.join(und, ["u", "v"])
    return closed.agg(F.count(F.lit(1)).alias("triangles"))


# ---------------------------------------------------------------- iterative


def follower_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-5,
    rounds_per_check: int = 5,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """``(node, rank)``: PageRank with rank flowing from follower to followed.

    Nodes are users on a distinct non-self-loop edge; a dangling node's rank is
    spread evenly over all nodes, and ranks sum to 1.

    Uses the linear-system form: iterate ``x <- (1 - d)/N + d * sum x(u)/out(u)``
    with dangling nodes simply leaking mass, then normalise ``x`` to sum 1. With a
    uniform teleport vector that equals PageRank with uniform dangling
    redistribution (Langville and Meyer, 2004), and it needs no global sum per
    iteration, so several iterations run as one lazy plan between checkpoints.
    Iteration stops when the largest relative change of any value across the
    last ``rounds_per_check`` rounds falls below ``tolerance``: with error
    shrinking by ``d`` per round, the remaining error is then below
    ``d^r / (1 - d^r)`` times that change (0.8 times it for ``r = 5``).
    Each round shrinks the error by ``d``, so the loop always ends.

    The link table is a loop invariant: persisted, partitioned by source and
    split into slices for sources with many links (see
    :mod:`tally.operators.skew`), so each round shuffles only the per-node values
    and the per-destination contributions, and a lost executor recomputes it
    from a short lineage. The value vector is checkpointed.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = clean_edges(edges).select(F.col("fr").alias("src"), F.col("id").alias("dst"))
    out_deg = cut(links.groupBy("src").agg(F.count(F.lit(1)).alias("out_deg")))
    weighted, slices = sliced(
        links.join(out_deg, "src").select(
            "src", "dst", (F.lit(1.0) / F.col("out_deg")).alias("w")
        ),
        "src",
        parts,
        rows_per_slice,
    )
    nodes = (
        links.select(F.explode(F.array("src", "dst")).alias("node"))
        .distinct()
        .join(slices.withColumnRenamed("src", "node"), "node", "left")
        .repartition(parts, "node")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    teleport = F.lit((1.0 - damping) / n)

    def step(x: DataFrame) -> DataFrame:
        values = fan_out(x.select(F.col("node").alias("src"), "x", SLICES))
        contrib = (
            weighted.join(values, ["src", SLICE])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("w")).alias("c"))
        )
        value = (teleport + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")
        return nodes.join(contrib, "node", "left").select("node", value, SLICES)

    x = cut(nodes.select("node", F.lit(1.0 / n).alias("x"), SLICES))
    try:
        while True:
            prev = x
            for _ in range(rounds_per_check):
                x = step(x)
            x = cut(x)
            stats = (
                x.join(prev.select("node", F.col("x").alias("prev")), "node")
                .agg(
                    F.max(F.abs(F.col("x") - F.col("prev")) / F.col("x")).alias("change"),
                    F.sum("x").alias("total"),
                )
                .first()
            )
            if stats["change"] < tolerance:
                return x.select("node", (F.col("x") / F.lit(stats["total"])).alias("rank"))
    finally:
        nodes.unpersist()
        weighted.unpersist()


def follower_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: weakly connected components labelled by their smallest id.

    The number of rounds grows with the logarithm of the graph, not with its
    longest chain (see :mod:`tally.operators.components`). A user who only follows
    itself is a component of its own.
    """
    both = edges.where(F.col("id").isNotNull() & F.col("fr").isNotNull())
    nodes = both.select(F.explode(F.array("id", "fr")).alias("node")).distinct()
    found = connected_components(both.select(F.col("id").alias("a"), F.col("fr").alias("b")))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def follow_strong_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: users who can all reach each other along follow links, labelled by the smallest id."""
    return strong_components(edges.select(F.col("fr").alias("src"), F.col("id").alias("dst")))


def follow_core_numbers(edges: DataFrame) -> DataFrame:
    """``(node, core)``: the largest k such that the user belongs to a set in which everyone is linked to k others of it.

    Direction and repetition of links make no difference.
    """
    return core_numbers(clean_edges(edges).toDF("a", "b"))


def follow_communities(edges: DataFrame) -> DataFrame:
    """``(node, community)``: users grouped so that they follow each other more than outsiders.

    Users who follow each other are linked twice as strongly as those where only one
    follows. ``community`` is the smallest id of the group. Users on no link to
    another user are left out.
    """
    pair = F.least("id", "fr").alias("a"), F.greatest("id", "fr").alias("b")
    return communities(clean_edges(edges).groupBy(*pair).agg(F.count(F.lit(1)).alias("weight")))


def follow_distance_to_user(
    edges: DataFrame,
    target: int = 7,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """``(user, hops)``: length of the shortest follow chain from each user to ``target``.

    Breadth-first search backwards from the target: round ``k`` takes the
    followers of round ``k - 1``'s users that no earlier round reached. The
    follower table is a persisted loop invariant partitioned by the followed
    user, with a much-followed user's rows split into slices (the target is
    often such a user); each round's frontier is checkpointed, and the result is
    the union of the frontiers, so no round rewrites the users already reached.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = edges.where(F.col("id").isNotNull() & F.col("fr").isNotNull() & (F.col("id") != F.col("fr")))
    followers, slices = sliced(
        both.select(F.col("id").alias("user"), F.col("fr").alias("follower")).distinct(),
        "user",
        parts,
        rows_per_slice,
    )
    start = spark.createDataFrame([(target,)], "user bigint")
    frontier = cut(start.join(slices, "user", "left"))
    rounds = [frontier.select("user", F.lit(0).alias("hops"))]
    try:
        for k in count(1):
            reached = rounds[0].select("user")
            for r in rounds[1:]:
                reached = reached.unionByName(r.select("user"))
            step = (
                followers.join(fan_out(frontier), ["user", SLICE])
                .select(F.col("follower").alias("user"))
                .distinct()
                .join(reached, "user", "left_anti")
                .join(slices, "user", "left")
            )
            step = cut(step)
            if step.limit(1).count() == 0:
                result = rounds[1:]
                if not result:
                    return spark.createDataFrame([], "user bigint, hops int")
                out = result[0]
                for r in result[1:]:
                    out = out.unionByName(r)
                return out.select("user", F.col("hops").cast("int"))
            rounds.append(step.select("user", F.lit(k).alias("hops")))
            frontier = step
    finally:
        followers.unpersist()


def audience_overlap(edges: DataFrame, more_than: int = 3, k: int = 10) -> DataFrame:
    """``(account, rank, other, common, similarity)``: for each account with more than
    ``more_than`` followers, the ``k`` such accounts that share most of its followers.

    ``similarity`` is the shared followers' part of all followers of either account.
    The tasks that count shared followers keep each account's best ``k`` of theirs only.
    """
    # Dealt by follower first, so that neither dropping repeated edges nor grouping them moves them again.
    e = clean_edges(edges.repartition("fr"))
    followed = F.struct(F.col("id").alias("item"), F.lit(1).cast("bigint").alias("n"))
    groups = cut(e.groupBy("fr").agg(F.collect_list(followed).alias("items")))  # read twice below
    sizes = groups.select(F.explode("items.item").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    known = sizes.where(F.col("size") > more_than)
    pairs = unordered_pairs(groups, "size", known=known, best=lambda *some: most_alike(*some, k)).withColumnRenamed("count", "common")
    share = F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
    listed = pairs.select(F.col("a").alias("account"), F.col("b").alias("other"), "common", share.alias("similarity"))
    ranked = top_k_per_group(listed, ["account"], [F.col("similarity").desc(), F.col("other").asc()], k)
    return ranked.select("account", "rank", "other", "common", "similarity")


# ---------------------------------------------------------------- table entry points


def _follows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "follows").select("id", "fr")


def _pairs_from_lines(spark: SparkSession, root: str) -> DataFrame:
    return token_pairs(load(spark, root, "follow_lines").select("line_id", "line"))


def follower_counts_from(spark, root):
    return follower_counts(_follows(spark, root))


def following_counts_from(spark, root):
    return following_counts(_follows(spark, root))


def follower_outliers_from(spark, root):
    return follower_outliers(_follows(spark, root))


def follower_counts_delimited_lines_from(spark, root):
    return follower_counts_lines(_follows(spark, root))


def load_follow_pairs_from(spark, root):
    return _pairs_from_lines(spark, root)


def two_hop_paths_from(spark, root):
    return two_hop_paths(_pairs_from_lines(spark, root).select("id", "fr"))


def two_hop_reach_from(spark, root):
    return two_hop_reach(_follows(spark, root))


def two_hop_reach_size_from(spark, root):
    return two_hop_reach_size(_follows(spark, root))


def approx_two_hop_reach_size_from(spark, root):
    return approx_two_hop_reach_size(_follows(spark, root))


def clean_follow_edges_from(spark, root):
    return clean_edges(_follows(spark, root))


def mutual_follows_from(spark, root):
    return mutual_follows(_follows(spark, root))


def follower_degree_histogram_from(spark, root):
    return follower_degree_histogram(_follows(spark, root))


def top_followed_users_from(spark, root):
    return top_followed_users(_follows(spark, root))


def follower_reciprocity_from(spark, root):
    return follower_reciprocity(_follows(spark, root))


def approx_distinct_followers_from(spark, root):
    return approx_distinct_followers(_follows(spark, root))


def follow_recommendations_from(spark, root):
    return follow_recommendations(_follows(spark, root))


def follow_triangles_from(spark, root):
    return follow_triangles(_follows(spark, root))


def follower_pagerank_from(spark, root):
    return follower_pagerank(_follows(spark, root))


def follower_components_from(spark, root):
    return follower_components(_follows(spark, root))


def follow_distance_to_user_from(spark, root):
    return follow_distance_to_user(_follows(spark, root))


def audience_overlap_from(spark, root):
    return audience_overlap(_follows(spark, root))


def follow_communities_from(spark, root):
    return follow_communities(_follows(spark, root))


def follow_strong_components_from(spark, root):
    return follow_strong_components(_follows(spark, root))


def follow_core_numbers_from(spark, root):
    return follow_core_numbers(_follows(spark, root))
