"""Phrase search from an index of where every word stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.tokens import blank_tokens
from tally.operators.lineage import scratch_path
from tally.sources.tables import load

WORD_SLICES = 16

def write_word_index(corpus: DataFrame, path: str) -> None:
    """Write ``(word, line_id, position)`` for every word of ``corpus (line_id, line)`` to ``path``.

    Rows of a word lie together, in order of line and position, so Parquet stores the
    repeated words and the rising numbers in little space, and a reader that asks for a
    few words skips the other row groups. A frequent word is dealt to several files.
    """
    places = corpus.select("line_id", F.posexplode(blank_tokens("line")).alias("position", "word"))
    order = ["word", "line_id", "position"]
    places.select(*order).repartitionByRange("word", "line_id").sortWithinPartitions(*order).write.parquet(path)


def known_places(index: DataFrame, words: DataFrame) -> DataFrame:
    """The rows of ``index`` whose word is in ``words (word)``, each line's together.

    A frequent word's places are dealt to several tasks by their line. The lines are dealt
    to a fixed number of partitions: the places take little space when shuffled, so Spark
    would merge partitions that need much memory once their phrases are formed.
    """
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(WORD_SLICES - 1))).alias("slice")
    slice_of = F.pmod(F.xxhash64("line_id"), F.lit(WORD_SLICES)).cast("int")
    known = index.withColumn("slice", slice_of).join(words.select("word", every_slice), ["word", "slice"], "left_semi")
    return known.drop("slice").repartition(parts, "line_id")


def find_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(phrase, line_id, occurrences)``: the places in each line where a phrase begins.

    ``phrases`` holds one ``phrase`` a row, its words parted by blanks; equal ones count
    once. Only index rows of words that some phrase holds are read on. Every such place
    offers one stretch of words per length that occurs among the phrases, so the work
    grows with the index and not with phrases times places of a common word.
    """
    wanted = phrases.select(blank_tokens("phrase").alias("words")).where(F.size("words") > 0).distinct()
    lengths = [r.n for r in wanted.select(F.size("words").alias("n")).distinct().orderBy("n").collect()]  # a few numbers
    if not lengths:
        return index.select(F.col("word").alias("phrase"), "line_id", F.lit(0).cast("bigint").alias("occurrences")).limit(0)
    known = known_places(index, wanted.select(F.explode("words").alias("word")).distinct())
    line = Window.partitionBy("line_id").orderBy("position")
    ahead = line.rowsBetween(0, lengths[-1] - 1)
    near = known.select(
        "line_id", F.collect_list("word").over(ahead).alias("next"), F.collect_list("position").over(ahead).alias("at")
    )
    # The words left out above leave gaps: a stretch counts if its last word is as far on as it is long.
    whole = [F.when(F.get("at", F.lit(n - 1)) == F.get("at", F.lit(0)) + n - 1, F.array_join(F.slice("next", 1, n), " ")) for n in lengths]
    stretches = near.select("line_id", F.explode(F.array(*whole)).alias("phrase")).where("phrase IS NOT NULL")
    counts = stretches.groupBy("phrase", "line_id").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.join(wanted.select(F.array_join("words", " ").alias("phrase")), "phrase", "left_semi")


def short_lines(corpus: DataFrame, fewest: int = 2, most: int = 4) -> DataFrame:
    """The lines of ``fewest`` to ``most`` words as phrases."""
    return corpus.where(F.size(blank_tokens("line")).between(fewest, most)).select(F.col("line").alias("phrase"))


def phrase_search_from(spark: SparkSession, root: str) -> DataFrame:
    """Where the short lines of the corpus stand again, answered from a word index."""
    corpus = load(spark, root, "corpus_lines").select("line_id", "line")
    path = scratch_path(spark, "word-index")
    write_word_index(corpus, path)
    return find_phrases(spark.read.parquet(path), short_lines(corpus))
