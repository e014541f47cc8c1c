"""Render rows as the text lines the jobs store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_text(c: Column | str) -> Column:
    """A value as text, NULL written as an empty field."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def delimited(cols: Sequence[Column | str], sep: str = "\t") -> Column:
    """Join values with ``sep``; a NULL becomes an empty field so columns never shift."""
    return F.concat_ws(sep, *[field_text(c) for c in cols])


def pair_key(a: Column | str, b: Column | str) -> Column:
    """A two-string key written as ``(a, b)``."""
    return F.format_string("(%s, %s)", field_text(a), field_text(b))
