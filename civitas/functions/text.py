"""Text normalisation with built-in regular expressions (Java regex, Unicode-aware via ``(?U)``)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Maximal runs of Unicode letters and digits: the words of a text.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(_col(col), r"(?U)^\s+|\s+$", "")


def collapse_ws(col: Column | str) -> Column:
    """Trim, and replace each inner run of Unicode white space by one space."""
    return trim_ws(F.regexp_replace(_col(col), r"(?U)\s+", " "))


def is_blank(col: Column | str) -> Column:
    """True for an empty or white-space-only text."""
    return trim_ws(col) == F.lit("")


def words(col: Column | str) -> Column:
    """The lower-cased words of a text, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(_col(col), F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def normalized_categories(col: Column | str) -> Column:
    """A business's categories trimmed and lower-cased, empty ones dropped, each listed once."""
    cleaned = F.transform(_col(col), lambda c: F.lower(trim_ws(c)))
    return F.array_distinct(F.filter(cleaned, lambda c: c.isNotNull() & (c != F.lit(""))))
