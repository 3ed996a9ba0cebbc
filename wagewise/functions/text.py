"""Text expressions: Unicode lower-casing, trimming, blanks and header names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: the Unicode White_Space set
# plus the four information separators U+001C..U+001F.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(col: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace (tab, newline, NBSP ...)."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """Empty text becomes NULL; everything else passes through."""
    return F.nullif(col, F.lit(""))


def clean_text(col: Column) -> Column:
    """Trim outer Unicode whitespace, then turn the empty result into NULL."""
    return blank_to_null(unicode_trim(col))


def is_blank(col: Column) -> Column:
    """True for text that is empty or whitespace only (NULL stays NULL)."""
    return unicode_trim(col) == F.lit("")


# Header normalisation, applied in this order: lower-case; runs of whitespace,
# '-' or '/' become '_'; characters outside a-z0-9_ are dropped; repeated '_'
# collapse; outer '_' are stripped.
_HEADER_SEPARATORS = re.compile(r"[\s\-/]+")
_HEADER_DROP = re.compile(r"[^a-z0-9_]")
_HEADER_REPEATS = re.compile(r"_+")


def normalize_header_name(name: str) -> str:
    """Python form of the header rule, used where headers are decoded on executors."""
    out = name.lower()
    out = _HEADER_SEPARATORS.sub("_", out)
    out = _HEADER_DROP.sub("", out)
    out = _HEADER_REPEATS.sub("_", out)
    return out.strip("_")


def normalize_header(col: Column) -> Column:
    """Column form of the header rule; matches :func:`normalize_header_name`."""
    out = F.lower(col)
    out = F.regexp_replace(out, r"(?U)[\s\x1c-\x1f\-/]+", "_")
    out = F.regexp_replace(out, r"[^a-z0-9_]", "")
    out = F.regexp_replace(out, r"_+", "_")
    return F.btrim(out, F.lit("_"))


def words(col: Column) -> Column:
    """Maximal runs of Unicode letters or decimal digits, each lower-cased."""
    return F.transform(F.regexp_extract_all(col, F.lit(r"[\p{L}\p{Nd}]+"), 0), lambda w: F.lower(w))


def characters(col: Column) -> Column:
    """Every Unicode code point of the text, whitespace and newlines included."""
    return F.regexp_extract_all(col, F.lit(r"(?s)."), 0)
