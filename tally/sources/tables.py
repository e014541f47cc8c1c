"""Load named Parquet tables from a directory holding ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """A glob naming the table's file(s), usable as a streaming file source path.

    The streaming file source lists a directory; the glob lets it pick up a
    table stored either as one file or as a directory of part files.
    """
    return os.path.join(root, f"{name}.parq[u]et")
