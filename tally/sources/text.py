"""Line-oriented text: plain lines, first tab field, word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.tokens import first_field, whitespace_tokens


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(line)`` per line of a file or directory of text files."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def first_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Schemaless tab-delimited records reduced to field 0: ``(..., field)``.

    NULL lines give no row; the field is the text before the first tab, or the
    whole line, and may be empty. Nothing is trimmed.
    """
    return (
        lines.where(F.col(line_col).isNotNull())
        .withColumn("field", first_field(line_col))
        .drop(line_col)
    )


def read_first_field(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-delimited text without a schema, keeping field 0 as ``line``."""
    return read_lines(spark, path).select(first_field("line").alias("line"))


def word_set(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct whitespace-separated words of a word-list file: ``(word)``."""
    return (
        lines.select(F.explode(whitespace_tokens(line_col)).alias("word"))
        .distinct()
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    return word_set(read_lines(spark, path))
