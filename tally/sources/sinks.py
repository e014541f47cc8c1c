"""Text sinks. Both refuse an output folder that already exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.render import delimited, field_text, pair_key


def key_value_lines(
    df: DataFrame, keys: Sequence[str], value: str | Column, value_json: bool = False
) -> Column:
    """``key<TAB>value``; a two-column key prints as ``(a, b)``; maps print as JSON."""
    key = pair_key(*keys) if len(keys) == 2 else field_text(keys[0])
    val = F.col(value) if isinstance(value, str) else value
    val_text = F.to_json(val) if value_json else field_text(val)
    return F.concat(key, F.lit("\t"), val_text).alias("value")


def clustered(df: DataFrame, keys: Sequence[str], num_files: int) -> DataFrame:
    """All rows of one leading key in the same partition, sorted by the whole key."""
    return df.repartition(num_files, keys[0]).sortWithinPartitions(*keys)


def write_key_value(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    value: str,
    num_files: int,
    value_json: bool = False,
) -> None:
    """Write ``key<TAB>value`` text into ``num_files`` files, key-sorted within each."""
    out = clustered(df, keys, num_files).select(
        key_value_lines(df, keys, value, value_json)
    )
    out.write.mode("errorifexists").text(path)


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``line`` per row, NULL as an empty field, no header or quoting."""
    return df.select(delimited(df.columns, sep).alias("line"))


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def write_delimited(
    df: DataFrame, path: str, sep: str = "\t", sort: Sequence[Column | str] | None = None
) -> None:
    """Write delimited rows; with ``sort``, rows are globally ordered across files."""
    if sort:
        df = df.orderBy(*sort)
    write_lines(delimited_lines(df, sep), path)
