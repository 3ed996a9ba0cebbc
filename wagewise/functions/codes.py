"""Occupation code expressions over the parent/child hierarchy.

A parent occupation code is ``NN-NNNN``; a child code is ``NN-NNNN.NN`` and its
parent is the text before the first dot. The major group is the two leading
digits of a code when a hyphen follows them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid occupation code: two ASCII digits, '-', four ASCII digits, optionally
# '.' and two ASCII digits, and nothing else.
CODE_PATTERN = r"^[0-9]{2}-[0-9]{4}(\.[0-9]{2})?\z"

# Release-flag spellings that count as true (compared after lower-casing).
TRUE_FLAG_VALUES = ("true", "t", "1")


def parent_code(col: Column) -> Column:
    """Text before the first '.', or the whole text when there is no dot."""
    return F.split_part(col, F.lit("."), F.lit(1))


def major_group(col: Column) -> Column:
    """Two leading digits when a '-' follows them; otherwise NULL."""
    return F.nullif(F.regexp_extract(col, r"^([0-9]{2})-", 1), F.lit(""))


def truthy_flag(col: Column) -> Column:
    """1 when the flag text is 'true', 't' or '1'; 0 otherwise, NULL included."""
    return F.when(col.isin(*TRUE_FLAG_VALUES), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_valid_code(col: Column) -> Column:
    """True only for a well-formed parent or child code; NULL counts as invalid."""
    return F.coalesce(col.rlike(CODE_PATTERN), F.lit(False))
