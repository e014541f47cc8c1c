"""Tokenizers. Each returns an ``array<string>`` column and yields NULL for a NULL line.

They are deliberately different; each job names the one it uses:

* :func:`blank_tokens` - maximal runs of characters other than space, tab, line
  feed, carriage return and form feed (vertical tab belongs to tokens). Never
  yields an empty token.
* :func:`whitespace_split` - split on runs of any whitespace (the five above plus
  vertical tab); a line starting with whitespace yields a leading ``''`` token,
  trailing whitespace yields nothing.
* :func:`whitespace_tokens` - the same separators, with empty pieces dropped.
* :func:`punct_tokens` - maximal runs of characters other than space, double
  quote, comma, parentheses and asterisk.
* :func:`word_char_tokens` - maximal runs of ASCII letters, digits and underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of blank_tokens: space, tab, line feed, carriage return, form feed.
BLANK_TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# Whitespace for whitespace_split: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"
# Separators of punct_tokens: space, double quote, comma, '(', ')' and '*'.
PUNCT_TOKEN_PATTERN = r'[^ ",()*]+'
# Word characters: ASCII letters, digits and underscore.
WORD_CHAR_PATTERN = r"[A-Za-z0-9_]+"
WORD_ONLY_PATTERN = r"\A[A-Za-z0-9_]+\z"
# A run of non-word characters followed by ']'.
NONWORD_BEFORE_BRACKET = r"[^A-Za-z0-9_]+\]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_all(c: Column | str, pattern: str) -> Column:
    """All maximal matches of ``pattern`` in ``c``, in order."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), F.lit(0))


def blank_tokens(c: Column | str) -> Column:
    return extract_all(c, BLANK_TOKEN_PATTERN)


def whitespace_split(c: Column | str) -> Column:
    stripped = F.regexp_replace(_col(c), WHITESPACE_RUN + r"\z", "")
    return F.split(stripped, WHITESPACE_RUN)


def whitespace_tokens(c: Column | str) -> Column:
    return extract_all(c, WHITESPACE_TOKEN_PATTERN)


def punct_tokens(c: Column | str) -> Column:
    return extract_all(c, PUNCT_TOKEN_PATTERN)


def word_char_tokens(c: Column | str) -> Column:
    return extract_all(c, WORD_CHAR_PATTERN)


def is_word_only(c: Column | str) -> Column:
    """True when the whole string is ASCII letters, digits and underscore."""
    return _col(c).rlike(WORD_ONLY_PATTERN)


def blank_before_bracket(c: Column | str) -> Column:
    """Replace each run of non-word characters that ends in ``]`` by one space."""
    return F.regexp_replace(_col(c), NONWORD_BEFORE_BRACKET, " ")


def first_field(c: Column | str, sep: str = "\t") -> Column:
    """Text before the first ``sep``, or the whole string when there is none."""
    return F.substring_index(_col(c), sep, 1)


def full_match(c: Column | str, pattern: str) -> Column:
    """Whole-string regular-expression match; NULL input never matches."""
    return F.coalesce(_col(c).rlike(r"\A(?:" + pattern + r")\z"), F.lit(False))


def split_lines(c: Column | str) -> Column:
    """Split multi-line text into its lines (CRLF, CR or LF)."""
    return F.split(_col(c), r"\r\n|\r|\n")
