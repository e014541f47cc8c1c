"""Intermediate tables on shared storage.

Iterative jobs cut their lineage by writing a table each round, so a lost
executor costs one task, not a replay from the source. The folder comes from the
session: ``spark.checkpoint.dir`` must name storage every executor can reach.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The context's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


class Rounds:
    """The tables that one job writes between its steps.

    ``release`` deletes the tables no later step reads; it only ever touches
    folders that this object wrote.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back, with a one-step lineage and a known size."""
        path = scratch_path(self.spark, "round")
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = saved, path
        return saved

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``save``."""
        for table in tables:
            _, path = self._paths.pop(id(table))
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def numbered(df: DataFrame) -> DataFrame:
    """``(row, item)``: each row of ``df`` as the struct ``item`` with a unique number.

    The table is written, so every later read sees the same numbers, and a number
    picks exactly one of several equal rows.
    """
    return cut(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("item")))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return it with a one-step lineage."""
    return Rounds(df.sparkSession).save(df)
