"""Scalar column expressions shared by every operator."""

from wagewise.functions.codes import (
    CODE_PATTERN,
    is_valid_code,
    major_group,
    parent_code,
    truthy_flag,
)
from wagewise.functions.numbers import (
    NUMBER_PATTERN,
    benchmark_diff,
    benchmark_ratio,
    cast_decimal,
    fails_number_rule,
    is_number_text,
    money_text,
    parse_number,
    round_half_up,
    safe_divide,
)
from wagewise.functions.text import (
    UNICODE_WHITESPACE,
    blank_to_null,
    characters,
    clean_text,
    is_blank,
    normalize_header,
    normalize_header_name,
    unicode_trim,
    words,
)

__all__ = [
    "CODE_PATTERN",
    "NUMBER_PATTERN",
    "UNICODE_WHITESPACE",
    "benchmark_diff",
    "benchmark_ratio",
    "blank_to_null",
    "cast_decimal",
    "characters",
    "clean_text",
    "fails_number_rule",
    "is_blank",
    "is_number_text",
    "is_valid_code",
    "major_group",
    "money_text",
    "normalize_header",
    "normalize_header_name",
    "parent_code",
    "parse_number",
    "round_half_up",
    "safe_divide",
    "truthy_flag",
    "unicode_trim",
    "words",
]
