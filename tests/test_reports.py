"""Ranked reports, headlines and the report export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from tests.oracle import assert_same_rows
from wagewise.operators.cleaning import EmptyInputError, MissingColumnError
from wagewise.plans import reports

CASES = [
    (reports.run_skill_importance_by_major_group, reports.SKILL_IMPORTANCE_BY_MAJOR_GROUP_SQL),
    (reports.run_parent_child_coverage, reports.PARENT_CHILD_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def _linked(spark, rows):
    schema = "onet_soc_code string, skill_id string, a_mean double"
    return spark.createDataFrame(rows, schema)


def test_headlines_by_hand(spark):
    linked = _linked(spark, [
        ("29-1141.00", "s1", 90000.0), ("29-1141.01", "s1", 90000.0), ("29-1151.00", "s1", 150000.5),
        ("11-1011.00", "s1", 200000.0), ("11-1011.00", "s2", None), ("x-1", "s1", 5.0),
        ("35-2014.00", "s1", None), ("13-2011.00", "s1", 1234.5),
    ])
    by_group = reports.avg_wage_by_major_group(linked).collect()
    assert [r.soc_major_group for r in by_group] == ["11", "29", "13", "35"]
    assert by_group[-1].avg_annual_mean_wage is None
    top = reports.top_codes_by_wage(linked).collect()
    assert [r.onet_soc_code for r in top][:4] == ["11-1011.00", "29-1151.00", "29-1141.00", "29-1141.01"]
    row = reports.wage_headlines(reports.avg_wage_by_major_group(linked),
                                 reports.top_codes_by_wage(linked)).collect()
    assert row == [Row(top_group="11", top_group_wage="$200,000", top_code="11-1011.00",
                       top_code_wage="$200,000",
                       top_codes="11-1011.00, 29-1151.00, 29-1141.00, 29-1141.01, 13-2011.00")]


def test_skills_and_states_are_ranked_by_their_means(spark):
    linked = _linked(spark, [("1", "a", 10.0), ("2", "a", 30.0), ("1", "b", 25.0), ("1", "c", None)])
    found = [(r.skill_id, r.skill_rows, r.avg_annual_mean_wage, r["rank"]) for r in reports.top_skills_by_parent_wage(linked).orderBy("rank").collect()]
    assert found == [("b", 1, 25.0, 1), ("a", 2, 20.0, 2), ("c", 1, None, 3)]
    compared = spark.createDataFrame([("md", 1.5), ("md", 0.5), ("ca", 1.25), ("tx", None)], "prim_state string, ratio_annual_mean_wage double")
    found = [(r.prim_state, r.occupations, r.rated, r.avg_ratio, r["rank"]) for r in reports.state_ratio_ranking(compared).orderBy("rank").collect()]
    assert found == [("ca", 1, 1, 1.25, 1), ("md", 2, 2, 1.0, 2), ("tx", 1, 0, None, 3)]


def test_money_text_rounds_half_to_even(spark):
    linked = _linked(spark, [("13-2011.00", "s1", 1234.5)])
    row = reports.wage_headlines(reports.avg_wage_by_major_group(linked),
                                 reports.top_codes_by_wage(linked)).first()
    assert row.top_group_wage == "$1,234"


def test_reports_fail_on_empty_or_unresolvable_view(spark):
    with pytest.raises(EmptyInputError):
        reports.avg_wage_by_major_group(_linked(spark, []))
    no_wage = spark.createDataFrame([("29-1141.00", 1.0)], "onet_soc_code string, wage double")
    with pytest.raises(MissingColumnError):
        reports.avg_wage_by_major_group(no_wage)
    no_code = spark.createDataFrame([("29-1141.00", 1.0)], "code string, a_mean double")
    with pytest.raises(MissingColumnError):
        reports.top_codes_by_wage(no_code)


def test_fallback_column_names(spark):
    linked = spark.createDataFrame([("29-1141.00", "1000")], "soc_code string, oews_a_mean string")
    assert reports.top_codes_by_wage(linked).first().avg_annual_mean_wage == 1000.0
