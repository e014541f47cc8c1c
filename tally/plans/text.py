"""Text jobs: word counts, exclusions, co-occurrence pairs and stripes, relative
frequencies, per-file statistics and bounded-memory estimates.

The unit of context is the line. Three tokenizers are in use and are not
interchangeable (see :mod:`tally.functions.tokens`). No job lowercases or stems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.render import pair_key
from tally.functions.tokens import (
    blank_before_bracket,
    blank_tokens,
    first_field,
    is_word_only,
    punct_tokens,
    whitespace_split,
    whitespace_tokens,
    word_char_tokens,
)
from tally.operators.cooccur import (
    line_entries,
    marginal_pair_counts,
    pair_counts,
    word_marginals,
)
from tally.operators.lineage import cut
from tally.operators.ranking import top_k_per_group, top_n
from tally.operators.sketches import heavy_hitters
from tally.sources.tables import load
from tally.sources.text import first_fields, word_set

# ---------------------------------------------------------------- word counts


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every blank-delimited token of every line as a row ``(word)``."""
    return lines.select(F.explode(blank_tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)``: occurrences of each token, case and punctuation kept.

    Partial aggregation combines counts inside each task before the shuffle,
    which is what a combiner or an in-mapper hash map would do by hand.
    """
    return words(lines, line_col).groupBy("word").count()


def word_count_clean(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)`` over the first tab field, split on space, ``"``, ``,``,
    ``(``, ``)`` and ``*``, keeping only tokens made wholly of ASCII word
    characters. Other tokens (``dog.``, ``café``) are dropped, never trimmed."""
    toks = punct_tokens(first_field(line_col))
    return (
        lines.select(F.explode(toks).alias("word"))
        .where(is_word_only("word"))
        .groupBy("word")
        .count()
    )


def word_count_excluding(
    lines: DataFrame, word_list: DataFrame, line_col: str = "line"
) -> DataFrame:
    """``(word, count)`` for tokens not exactly equal to a listed word.

    ``word_list`` has one ``word`` column (see :func:`tally.sources.text.word_set`).
    Words are counted first, so the list meets one row per word, however
    frequent a word is.
    """
    return word_count(lines, line_col).join(word_list.select("word").distinct(), "word", "left_anti")


def skip_word_hits(
    lines: DataFrame, word_list: DataFrame, line_col: str = "line"
) -> DataFrame:
    """``(word, count)`` for listed words that occur in the corpus: the complement
    of :func:`word_count_excluding` within :func:`word_count`."""
    return word_count(lines, line_col).join(word_list.select("word").distinct(), "word", "left_semi")


def word_count_excluding_any_case(lines: DataFrame, word_list: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)`` for tokens that equal no listed word after lower-casing both.

    Words keep their case, so ``Cat`` and ``cat`` are counted apart.
    """
    listed = word_list.select(F.lower("word").alias("listed")).distinct()
    return word_count(lines, line_col).join(listed, F.lower("word") == F.col("listed"), "left_anti")


def word_count_per_file(corpus: DataFrame) -> DataFrame:
    """``(file_name, word, count)``: occurrences of each token within each file."""
    return (
        corpus.select("file_name", F.explode(blank_tokens("line")).alias("word"))
        .groupBy("file_name", "word")
        .count()
    )


def word_file_frequency(corpus: DataFrame) -> DataFrame:
    """``(word, files, lines)``: distinct files and distinct lines holding each token."""
    per_line = corpus.select(
        "file_name", F.explode(F.array_distinct(blank_tokens("line"))).alias("word")
    )
    per_file = per_line.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines")
    )


def top_words(lines: DataFrame, n: int = 100, line_col: str = "line") -> DataFrame:
    """``(rank, word, count)``: the ``n`` most frequent tokens, ties by word."""
    counts = word_count(lines, line_col)
    ranked = top_n(counts, n, [F.col("count").desc(), F.col("word").asc()], "rank")
    return ranked.select("rank", "word", "count")


def approx_top_words(
    lines: DataFrame, n: int = 100, capacity: int = 10_000, line_col: str = "line"
) -> DataFrame:
    """``(word, est)``: the ``n`` most frequent tokens from bounded-memory summaries.

    Each task keeps at most ``capacity`` counters. For ``N`` tokens in total every
    estimate satisfies ``count <= est <= count + N / (capacity + 1)``.
    """
    items = words(lines, line_col).select(F.col("word").alias("item"))
    return heavy_hitters(items, n, capacity).select(
        F.col("item").alias("word"), "est"
    )


# lgConfigK of the distinct-count sketches: relative standard error about 0.4%.
DISTINCT_WORDS_LG_K = 16


def approx_distinct_words(corpus: DataFrame, lg_k: int = DISTINCT_WORDS_LG_K) -> DataFrame:
    """``(file_name, distinct_words)`` per file plus a corpus row with NULL file_name.

    One HyperLogLog sketch per file; the corpus row is the rollup's grand total.
    Files whose lines hold no tokens report 0.
    """
    toks = corpus.select("file_name", F.explode_outer(blank_tokens("line")).alias("word"))
    return toks.rollup("file_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias(
            "distinct_words"
        )
    )


# ---------------------------------------------------------------- co-occurrence


def _pair_tokens(drop_empty: bool):
    return whitespace_tokens if drop_empty else whitespace_split


def cooccurrence_pairs(
    lines: DataFrame, drop_empty: bool = False, line_col: str = "line"
) -> DataFrame:
    """``(word, neighbor, count)``: ordered pairs of distinct tokens sharing a line.

    Tokens split on runs of whitespace; a line that starts with whitespace gives a
    leading ``''`` token unless ``drop_empty``. Lines under two tokens are skipped.
    ``count(w, u)`` is the sum over lines of ``c_w * c_u``: symmetric, no diagonal.
    """
    toks = _pair_tokens(drop_empty)(line_col)
    return pair_counts(line_entries(lines, toks))


def cooccurrence_stripes(
    lines: DataFrame, drop_empty: bool = False, line_col: str = "line"
) -> DataFrame:
    """``(word, stripe: map<string, bigint>)``: the pair counts, one row per word.

    Every token of a line with two or more tokens gets a row; a word that only
    shares lines with copies of itself (``d d``) gets an empty map. Pair counts
    are fully combined before the per-word gather, so a stripe holds one entry
    per distinct neighbor. ``drop_empty`` removes the ``''`` token first.

    A word's neighbors are gathered as text, which takes half the room of an array.
    Tokens hold no white space, so a blank can stand between them.
    """
    toks = _pair_tokens(drop_empty)(line_col)
    # Only a line of equal words can hold a word without neighbors.
    equal = (F.size(toks) > 1) & (F.size(F.array_distinct(toks)) == 1)
    alone = lines.where(equal).select(toks[0].alias("word")).distinct()
    found = pair_counts(line_entries(lines, toks), listed=True)
    parts = found.select("word", F.array_join("neighbor", " ").alias("neighbors"), F.col("count").alias("counts"))
    gathered = parts.unionByName(alone, allowMissingColumns=True).groupBy("word").agg(
        F.flatten(F.transform(F.collect_list("neighbors"), lambda text: F.split(text, " "))).alias("neighbor"),
        F.flatten(F.collect_list("counts")).alias("count"),
    )
    return gathered.select("word", F.map_from_entries(F.sort_array(F.arrays_zip("neighbor", "count"))).alias("stripe"))


def relative_frequency(
    lines: DataFrame,
    normalize: bool = False,
    words_only: bool = False,
    drop_empty: bool = False,
    line_col: str = "line",
) -> DataFrame:
    """``(word, neighbor, freq)`` = ``count(w, u) / M(w)``.

    By default lines are first cleaned by blanking each run of non-word
    characters that ends in ``]``, then split on whitespace keeping a leading
    ``''``, and ``M(w)`` is the sum over lines of ``c_w * line length``, so a
    word's values sum to less than 1. ``normalize`` divides by the word's total
    pair count instead (values sum to 1). ``words_only`` takes maximal runs of
    ASCII word characters as the tokens. ``drop_empty`` removes the ``''`` token
    of indented lines before lines are counted.
    """
    if words_only:
        toks = word_char_tokens(line_col)
    else:
        toks = _pair_tokens(drop_empty)(blank_before_bracket(line_col))
    numbered = line_entries(lines, toks).withColumn("row", F.monotonically_increasing_id())
    entries = cut(numbered)  # read twice below
    # Written first: Spark then shuffles both sides and can split a frequent word's lines.
    marginals = cut(word_marginals(entries, "pairs" if normalize else "len"))
    return marginal_pair_counts(entries, marginals).select(
        "word",
        "neighbor",
        (F.col("count").cast("double") / F.col("marginal")).alias("freq"),
    )


def top_cooccurring_pairs(
    lines: DataFrame, n: int = 100, line_col: str = "line"
) -> DataFrame:
    """``(rank, word, neighbor, count)``: the ``n`` most frequent ordered pairs."""
    order = [F.col("count").desc(), F.col("word").asc(), F.col("neighbor").asc()]
    ranked = top_n(cooccurrence_pairs(lines, line_col=line_col), n, order, "rank")
    return ranked.select("rank", "word", "neighbor", "count")


def pair_count_lines(pairs: DataFrame, value: str = "count") -> DataFrame:
    """``(line)``: ``(word, neighbor)<TAB>value`` as stored by the pair jobs."""
    return pairs.select(
        F.concat(pair_key("word", "neighbor"), F.lit("\t"), F.col(value).cast("string")).alias(
            "line"
        )
    )


def cooccurrence_key_value_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return pair_count_lines(cooccurrence_pairs(lines, line_col=line_col))


def file_key_terms(corpus: DataFrame, k: int = 10) -> DataFrame:
    """``(file_name, rank, word, count, files, score)``: the ``k`` words that best tell a
    file from the others, by count times ``ln(all files / files with the word)``."""
    counts = word_count_per_file(corpus)
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = counts.select(F.count_distinct("file_name")).scalar()
    score = F.round(F.col("count") * F.ln(all_files / F.col("files")), 6).alias("score")
    scored = counts.join(files, "word").select("file_name", "word", "count", "files", score)
    ranked = top_k_per_group(scored, ["file_name"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("file_name", "rank", "word", "count", "files", "score")


# ---------------------------------------------------------------- table entry points


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "corpus_lines")


def _skip_list(spark: SparkSession, root: str) -> DataFrame:
    return word_set(load(spark, root, "skip_words"))


def word_count_from(spark, root):
    return word_count(_corpus(spark, root))


def word_count_clean_from(spark, root):
    return word_count_clean(_corpus(spark, root))


def word_count_excluding_from(spark, root):
    return word_count_excluding(_corpus(spark, root), _skip_list(spark, root))


def skip_word_hits_from(spark, root):
    return skip_word_hits(_corpus(spark, root), _skip_list(spark, root))


def word_count_excluding_any_case_from(spark, root):
    return word_count_excluding_any_case(_corpus(spark, root), _skip_list(spark, root))


def load_word_list_from(spark, root):
    return _skip_list(spark, root)


def first_field_lines_from(spark, root):
    return first_fields(_corpus(spark, root).select("line_id", "line"))


def word_count_per_file_from(spark, root):
    return word_count_per_file(_corpus(spark, root))


def word_file_frequency_from(spark, root):
    return word_file_frequency(_corpus(spark, root))


def top_words_from(spark, root):
    return top_words(_corpus(spark, root))


def approx_top_words_from(spark, root):
    return approx_top_words(_corpus(spark, root))


def approx_distinct_words_from(spark, root):
    return approx_distinct_words(_corpus(spark, root))


def cooccurrence_pairs_from(spark, root):
    return cooccurrence_pairs(_corpus(spark, root))


def cooccurrence_pairs_no_empty_from(spark, root):
    return cooccurrence_pairs(_corpus(spark, root), drop_empty=True)


def cooccurrence_stripes_from(spark, root):
    return cooccurrence_stripes(_corpus(spark, root))


def relative_frequency_from(spark, root):
    return relative_frequency(_corpus(spark, root))


def relative_frequency_normalized_from(spark, root):
    return relative_frequency(_corpus(spark, root), normalize=True)


def relative_frequency_words_only_from(spark, root):
    return relative_frequency(_corpus(spark, root), words_only=True)


def top_cooccurring_pairs_from(spark, root):
    return top_cooccurring_pairs(_corpus(spark, root))


def cooccurrence_key_value_lines_from(spark, root):
    return cooccurrence_key_value_lines(_corpus(spark, root))


def file_key_terms_from(spark, root):
    return file_key_terms(_corpus(spark, root))
