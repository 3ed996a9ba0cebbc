"""Numeric expressions: the strict number rule, exact rounding, safe ratios, money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagewise.functions.text import unicode_trim

# A number is an optional sign, ASCII digits with at most one decimal point
# (at least one digit), and an optional exponent. Everything else -- markers
# such as '*', '**', '#', '~', thousands separators, 'nan', 'inf' -- is not.
# \z anchors at the very end: Java's $ would also accept a trailing newline.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact decimal type used at the point of rounding, so that halves are decided
# on the decimal value rather than on its binary approximation.
EXACT_DECIMAL = "decimal(38,10)"


def is_number_text(col: Column) -> Column:
    """True when the (already trimmed) text follows the number rule."""
    return col.rlike(NUMBER_PATTERN)


def parse_number(col: Column) -> Column:
    """Trim, then parse text under the number rule to double; anything else is NULL."""
    trimmed = unicode_trim(col)
    # Trimming costs more than the rest, and only text that has a digit but isn't yet a number can need it.
    return F.when(is_number_text(col), col.try_cast("double")) \
        .when(col.rlike("[0-9]"), F.when(is_number_text(trimmed), trimmed.try_cast("double")))


def fails_number_rule(col: Column) -> Column:
    """True for non-blank text that the number rule would discard."""
    trimmed = unicode_trim(col)
    return F.when(is_number_text(col), F.lit(False)).otherwise((trimmed != F.lit("")) & ~is_number_text(trimmed))


def cast_decimal(col: Column, precision: int = 38, scale: int = 10) -> Column:
    """Strict cast to an exact decimal with explicit precision and scale."""
    return col.cast(f"decimal({precision},{scale})")


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round exactly to ``scale`` decimals, halves away from zero, as a double.

    Numbers of 1e28 and more have no decimals to round and stay as they are.
    """
    return F.coalesce(F.round(col.try_cast(EXACT_DECIMAL), scale).cast("double"), col.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Ratio of two exact decimals rounded to cents, halves away from zero, as a double.

    Cents come from whole-number division of the decimals, so no rounding of
    the quotient comes before. Ratios of 1e15 and more are rounded as doubles.
    """
    divisor = F.nullif(denominator, F.lit(0))
    doubled = F.call_function("div", F.try_multiply(F.abs(numerator), F.lit(200)) + F.abs(divisor), F.abs(divisor) * 2)
    near = F.try_divide(numerator.cast("double"), divisor.cast("double"))
    return F.when(F.abs(near) < 1e15, F.signum(near) * doubled / F.lit(100.0)).otherwise(near)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Ratio that is NULL for a zero or NULL denominator."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))


def benchmark_diff(value: Column, benchmark: Column) -> Column:
    """Value minus the unrounded benchmark, rounded to cents."""
    return round_half_up(value - benchmark)


def benchmark_ratio(value: Column, benchmark: Column) -> Column:
    """Value over the benchmark when the benchmark is above zero, else NULL; rounded."""
    return round_half_up(F.when(benchmark > 0, F.try_divide(value, benchmark)))


def money_text(col: Column) -> Column:
    """'$' and whole dollars with thousands separators, halves to even; NULL stays NULL."""
    whole = F.coalesce(F.format_number(F.bround(col.try_cast(EXACT_DECIMAL), 0), 0), F.format_number(col, 0))
    return F.concat(F.lit("$"), whole)
