"""Turn raw documents into token blocks for training.

Bad documents go first, then near-duplicates and documents that hold benchmark
passages; the rest is mixed by source and written as token ids. Every stage's
result is written to shared storage and read again by the next, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm import decontaminate, mixing, quality, simhash, token_blocks
from tally.operators.lineage import cut, scratch_path
from tally.sources.tables import load


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality discriminant accepts."""
    return quality.keep_good(docs, load(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without any passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, load(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the source mix, repeated as it asks."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token blocks and list them with their place and checksum."""
    return token_blocks.token_table(docs, scratch_path(spark, "tokens"), token_blocks.default_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table under ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
