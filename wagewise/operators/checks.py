"""Data checks: malformed codes, duplicate keys and rows, values the number rule discards.

Each check is a grouped count with map-side partial aggregation: duplicates
are first collapsed per full row, then per key, so neither a hot key nor a
block of repeated rows concentrates raw rows on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.functions.codes import is_valid_code
from wagewise.functions.numbers import fails_number_rule
from wagewise.functions.text import unicode_trim


def unpivot(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value",
            keep: Sequence[str] = ()) -> DataFrame:
    """Long format (keep..., column_name, value) of the listed same-typed columns.

    Expands rows inside the scan stage (no shuffle); callers filter and
    aggregate right after, so the widened rows never reach an exchange.
    """
    return df.unpivot(list(keep) or [], list(columns), name, value) if keep else \
        df.select(*columns).unpivot([], list(columns), name, value)


def check_key_pattern(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Invalid code values of one column with their row counts; NULL is invalid."""
    return (df.where(~is_valid_code(F.col(column)))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"))


def row_counts(df: DataFrame, name: str = "occurrences") -> DataFrame:
    """One row per distinct full row with the number of times it occurs (NULL equals NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that stand for a row's values in all of the columns (NULL equals NULL), so that wide rows are compared without moving them."""
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*parts).alias("first"), F.xxhash64(F.lit(1), *parts).alias("second"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with their occurrences."""
    return row_counts(df).where(F.col("occurrences") >= 2)


def check_duplicate_keys(df: DataFrame, keys: Sequence[str], file_column: str = "source_file") -> DataFrame:
    """Keys held by two or more rows: rows, distinct files and exact repeats of another row.

    Three aggregation levels -- full row, (key, file), key -- each combine
    partially before their shuffle.
    """
    per_row = row_counts(df.select(*keys, file_column, row_digest(df.columns).alias("_row")), "_row_count")
    per_file = per_row.groupBy(*keys, file_column).agg(F.sum("_row_count").alias("_row_count"), F.count(F.lit(1)).alias("distinct"))
    per_key = per_file.groupBy(*keys).agg(
        F.sum("_row_count").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("distinct").alias("distinct_rows"),
    )
    return (per_key.where(F.col("rows") >= 2)
            .select(*keys, F.col("rows").cast("long").alias("rows"), F.col("files").cast("long").alias("files"),
                    (F.col("rows") - F.col("distinct_rows")).cast("long").alias("identical")))


def check_duplicate_skill_keys(df: DataFrame, keys: Sequence[str], value: str = "data_value") -> DataFrame:
    """Skill keys held by two or more rows, with the number of distinct non-NULL values."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct(F.col(value)).alias("distinct_values"))
    return per_key.where(F.col("rows") >= 2)


def check_non_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the non-blank trimmed values that the number rule discards, with counts."""
    long = unpivot(df, columns)
    trimmed = unicode_trim(F.col("value"))
    return (long.where(F.col("value").isNotNull() & fails_number_rule(F.col("value")))
            .groupBy("column_name", trimmed.alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def any_fails_number_rule(columns: Sequence[str]) -> Column:
    """True when at least one of the columns holds a non-blank value the number rule discards."""
    terms = [F.coalesce(fails_number_rule(F.col(c)), F.lit(False)) for c in columns]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out
