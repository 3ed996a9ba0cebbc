"""Scalar rules: number parsing, trimming, header names, rounding, money text, codes."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagewise.functions import (
    is_valid_code,
    major_group,
    money_text,
    normalize_header,
    normalize_header_name,
    parent_code,
    parse_number,
    round_half_up,
    truthy_flag,
    unicode_trim,
)
from wagewise.plans.layers import curate_skill_frame, curate_wage_frame, raw_layer

PY_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_number_rule(spark):
    values = ["12", " 3.5 ", "+1e3", "-.5", "5.", "1,234", "*", "**", "#", "~", "nan", "inf", "", " ",
              "\xa012\t", "1.2.3", "0x1p3", "1d", "١٢", "12\n", None]
    got = _one(spark, parse_number, values)
    expected = [12.0, 3.5, 1000.0, -0.5, 5.0, None, None, None, None, None, None, None, None, None,
                12.0, None, None, None, None, 12.0, None]
    assert got == expected


def test_unicode_trim_matches_python_strip(spark):
    values = ["　x y ", "\x1c\x1fa", "​keep​", "\t\n\xa0", "plain"]
    assert _one(spark, unicode_trim, values) == [v.strip() for v in values]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12),
                min_size=1, max_size=15))
def test_header_rule_same_in_python_and_spark(spark, headers):
    got = _one(spark, normalize_header, headers)
    assert got == [normalize_header_name(h) for h in headers]


def test_round_half_up_on_decimal_value(spark):
    values = [1.005, 2.675, -1.005, 0.125, 1234.5, None]
    got = _one(spark, round_half_up, values, "v double")
    assert got == [1.01, 2.68, -1.01, 0.13, 1234.5, None]


def test_money_text_halves_to_even(spark):
    got = _one(spark, money_text, [1234.5, 1235.5, 200000.0, 0.4, None], "v double")
    assert got == ["$1,234", "$1,236", "$200,000", "$0", None]


def test_codes(spark):
    codes = ["29-1141.01", "29-1141", " 29-1141", "29–1141", "291141", "29-1141.1", "xx-xxxx", "29-1141.01\n",
             None]
    assert _one(spark, is_valid_code, codes) == [True, True, False, False, False, False, False, False, False]
    assert _one(spark, parent_code, ["29-1141.01", "29-1141", None]) == ["29-1141", "29-1141", None]
    assert _one(spark, major_group, ["29-1141.01", "2-1", "ab-1", None]) == ["29", None, None, None]
    assert _one(spark, truthy_flag, ["true", "t", "1", "false", None, "TRUE"]) == [1, 1, 1, 0, 0, 0]


def test_curation_is_idempotent(spark, odd_dir):
    wages = raw_layer(spark.read.parquet(f"{odd_dir}/wage_estimates.parquet"))
    once = curate_wage_frame(wages)
    text = [c for c, t in once.dtypes if t == "string"]
    twice = once.select(*[unicode_trim(F.col(c)).alias(c) if c in text else F.col(c) for c in once.columns])
    assert once.exceptAll(twice).count() == 0
    skills = raw_layer(spark.read.parquet(f"{odd_dir}/skill_ratings.parquet"))
    s1 = curate_skill_frame(skills)
    assert s1.exceptAll(curate_skill_frame(s1)).count() == 0
    assert raw_layer(skills).exceptAll(raw_layer(raw_layer(skills))).count() == 0


@pytest.mark.parametrize("text", ["1", "1.", ".5", "-1e-3", "+2E+4"])
def test_python_and_spark_number_rule_agree(spark, text):
    assert (_one(spark, parse_number, [text])[0] is not None) == bool(PY_NUMBER.fullmatch(text))
