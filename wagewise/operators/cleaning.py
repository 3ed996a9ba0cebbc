"""Cleaning operators: header names, renames, lower-casing, trimming, parsing.

Each operator is one ``select`` over the input, so a chain of them stays a
single narrow stage that whole-stage codegen compiles together.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wagewise.functions.numbers import parse_number
from wagewise.functions.text import clean_text, normalize_header_name, unicode_trim

log = logging.getLogger(__name__)


class EmptyInputError(ValueError):
    """Raised when a job is handed a table without rows."""


class MissingColumnError(ValueError):
    """Raised when none of the required or candidate columns exist."""


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def checked_header_names(headers: Sequence[str]) -> list[str]:
    """Normalise header names; fail on an empty name or two headers normalising alike."""
    names = [normalize_header_name(h) for h in headers]
    for header, name in zip(headers, names):
        if not name:
            raise ValueError(f"header {header!r} normalises to an empty name")
    seen: dict[str, str] = {}
    for header, name in zip(headers, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {header!r} both normalise to {name!r}")
        seen[name] = header
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule, by position (headers may hold '.' or '*')."""
    return df.toDF(*checked_header_names(df.columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by the map; entries naming absent columns change nothing."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def lowercase_values(df: DataFrame) -> DataFrame:
    """Lower-case every string cell by Unicode rules; other columns are untouched."""
    texts = set(string_columns(df))
    return df.select(*[F.lower(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])


def select_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep the listed columns in list order; a missing one is an error."""
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise MissingColumnError(f"selected columns missing from the input: {missing}")
    return df.select(*fields)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer Unicode whitespace from every text column."""
    texts = set(string_columns(df))
    return df.select(*[unicode_trim(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Text left empty becomes NULL."""
    texts = set(string_columns(df))
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in df.columns])


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim and null blanks in one projection (the two steps above, fused)."""
    texts = set(string_columns(df))
    return df.select(*[clean_text(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the listed text columns to double under the number rule; bad cells become NULL.

    A listed column that is absent is skipped with a warning.
    """
    wanted = []
    for c in columns:
        if c in df.columns:
            wanted.append(c)
        else:
            log.warning("column %s is absent and is not parsed", c)
    parsed = set(wanted)
    return df.select(*[parse_number(F.col(c)).alias(c) if c in parsed else F.col(c) for c in df.columns])


def resolve_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """The first candidate name present in the frame; none present is an error."""
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingColumnError(f"none of the columns {list(candidates)} exist; available: {df.columns}")


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Stop the job when the frame has no rows (a cheap limit-1 probe)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df


def filter_slice(df: DataFrame, equalities: Mapping[str, object]) -> DataFrame:
    """Keep rows where every named column equals its value (a conjunction of equalities)."""
    cond: Column | None = None
    for name, value in equalities.items():
        term = F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def exclude_total_rows(df: DataFrame, code_column: str = "occ_code", total_code: str = "00-0000") -> DataFrame:
    """Drop the all-occupations total row; a NULL code drops too, as in SQL."""
    return df.where(F.col(code_column) != F.lit(total_code))


def project_alias(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns under new names, in the map's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
