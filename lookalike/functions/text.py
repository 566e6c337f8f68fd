"""Whitespace and blank handling shared by every layer.

Java regular expressions need ``(?U)`` for Unicode ``\\s`` and ``\\d``. Even then
``\\s`` misses the information separators U+001C..U+001F, which Python's
``str.strip`` and ``re`` treat as whitespace, so ``WS`` adds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode whitespace character, matching Python's notion of whitespace.
WS = r"[\s\x1c-\x1f]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip``)."""
    return F.regexp_replace(col_(c), rf"(?U)^{WS}+|{WS}+$", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every run of Unicode whitespace, line breaks included, into one space."""
    return F.regexp_replace(col_(c), rf"(?U){WS}+", " ")


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces (as Spark's ``trim`` does) and turn the empty result into null."""
    trimmed = F.trim(col_(c))
    return F.when(trimmed != "", trimmed)


def is_blank(c: Column | str) -> Column:
    """True for null, empty or space-only text."""
    return F.coalesce(F.trim(col_(c)) == "", F.lit(True))


def flatten_text(c: Column | str) -> Column:
    """Line feeds become spaces, then Unicode whitespace is stripped from both ends."""
    return strip_unicode(F.replace(col_(c), F.lit("\n"), F.lit(" ")))
