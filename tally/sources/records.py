"""Typed parsing of delimited record lines (flights, flows, edges).

Lines are split on every separator with no quoting, so a double quote is an
ordinary character. Integer fields must be whole base-10 numbers (optional
leading minus, digits only) inside the column's range; anything else, including
``NA``, ``1.9``, `` 8`` and the empty string, becomes NULL. Missing trailing
fields are NULL and fields past the last declared one are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.schemas import EDGE_SCHEMA, FLIGHT_FIELDS, FLOW_FIELDS
from tally.sources.text import read_lines

INTEGER_TEXT = r"\A-?[0-9]+\z"
HEX_TEXT = r"\A(?:[0-9A-Fa-f]{2})+\z"
INTEGER_TYPES = {"int", "bigint"}


def typed_field(raw: Column, type_name: str) -> Column:
    """Convert one raw text field to ``type_name``; unparsable values become NULL."""
    if type_name in INTEGER_TYPES:
        return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(type_name))
    if type_name == "double":
        return raw.try_cast("double")
    if type_name == "binary":
        return F.when(raw.rlike(HEX_TEXT), F.unhex(raw))
    return F.nullif(raw, F.lit(""))


def split_fields(line: Column, sep: str) -> Column:
    """All fields of a line, empty ones and trailing ones included."""
    pattern = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    return F.split(line, pattern, -1)


def typed_columns(fields: Column, spec: list[tuple[str, str]]) -> list[Column]:
    return [
        typed_field(F.get(fields, i), type_name).alias(name)
        for i, (name, type_name) in enumerate(spec)
    ]


def parse_records(
    lines: DataFrame,
    spec: list[tuple[str, str]],
    sep: str,
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse each non-empty line into the typed columns of ``spec``."""
    fields = split_fields(F.col(line_col), sep)
    return lines.where(F.col(line_col) != "").select(
        *keep, *typed_columns(fields, spec)
    )


def parse_flight_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Comma-separated 29-field flight lines to typed columns, keeping ``line_id``.

    Header lines are not recognised; they load as rows with NULL numbers.
    """
    keep = tuple(c for c in lines.columns if c == "line_id")
    return parse_records(lines, FLIGHT_FIELDS, ",", line_col, keep)


def parse_flow_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Space-separated 113-field flow lines to typed columns, keeping ``line_id``.

    ``-`` marks an unknown value: numeric and binary fields read it as NULL,
    string fields keep it as text. Binary fields are hex, two digits per byte;
    anything else (including an odd digit count) reads as NULL.
    """
    keep = tuple(c for c in lines.columns if c == "line_id")
    return parse_records(lines, FLOW_FIELDS, " ", line_col, keep)


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tab-separated ``id<TAB>fr`` lines to 64-bit ids; bad fields become NULL."""
    spec = [(f.name, "bigint") for f in EDGE_SCHEMA.fields]
    return parse_records(lines, spec, "\t", line_col)


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated flight files with the declared 29-field schema, no header."""
    return parse_flight_lines(read_lines(spark, path))


def read_flows(spark: SparkSession, path: str) -> DataFrame:
    """Read space-separated flow logs with the declared 113-field schema."""
    return parse_flow_lines(read_lines(spark, path))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-delimited follower edges ``(id, fr)``; a row means ``fr`` follows ``id``."""
    return parse_edge_lines(read_lines(spark, path))


# Positions (from 0) of the integer fields of a flight record.
FLIGHT_INTEGER_POSITIONS = [i for i, (_, t) in enumerate(FLIGHT_FIELDS) if t == "int"]


def flight_line_checks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify each non-empty flight line: ``(line_id, valid, reason, <line>)``.

    ``reason`` is ``field_count`` unless the line has exactly 29 fields, else
    ``bad_number`` if an integer field is neither ``NA``, empty, nor a base-10
    integer within the 32-bit range, else NULL.
    """
    fields = split_fields(F.col(line_col), ",")
    bad = [
        ~(
            F.get(fields, i).isin("NA", "")
            | typed_field(F.get(fields, i), "int").isNotNull()
        )
        for i in FLIGHT_INTEGER_POSITIONS
    ]
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    reason = (
        F.when(F.size(fields) != len(FLIGHT_FIELDS), F.lit("field_count"))
        .when(any_bad, F.lit("bad_number"))
    )
    return (
        lines.where(F.col(line_col) != "")
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )
