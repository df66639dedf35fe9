"""Tokenizers and character filters for word statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, Unicode numbers (digits,
# fractions, superscripts) and underscore; anything else separates, including
# apostrophes, hyphens and combining marks.
UNICODE_NON_WORD = r"[^\p{L}\p{N}_]+"

# The same with ASCII word characters only: any non-ASCII character separates.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"

# Every character outside 7-bit ASCII.
NON_ASCII = r"[^\x00-\x7F]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unicode_tokens(col: Column | str) -> Column:
    """Lower-case with full Unicode case mapping, then split into Unicode
    words.  The array may hold empty strings at the ends; drop them after
    exploding."""
    return F.split(F.lower(_c(col)), UNICODE_NON_WORD)


def ascii_tokens(col: Column | str) -> Column:
    """Split into ASCII words, keeping case; may hold empty strings."""
    return F.split(_c(col), ASCII_NON_WORD)


def strip_non_ascii(col: Column | str) -> Column:
    """Delete every non-ASCII character."""
    return F.regexp_replace(_c(col), NON_ASCII, "")


def whitespace_tokens(col: Column | str) -> Column:
    """Split on runs of ASCII whitespace, ignoring leading and trailing
    whitespace, so no token is empty."""
    return F.regexp_extract_all(_c(col), F.lit(r"(\S+)"), 1)
