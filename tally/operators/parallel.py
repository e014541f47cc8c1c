"""Parallelism helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` out evenly to ``spark.sql.shuffle.partitions`` tasks.

    Used before a row-multiplying step (such as pair generation) whose input may
    arrive as a few large Parquet row groups.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
