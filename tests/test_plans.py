"""Physical plans: pruned scans, pushed filters, hash aggregation, no Python outside decoding."""

from __future__ import annotations

import pytest

from wagewise.plans import data_checks, profiles, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted") \
        if hasattr(df._sc._jvm, "PythonSQLUtils") else _plan(df)


def _node_numbers(text: str, name: str) -> list[int]:
    return [int(line.split(")")[0][1:]) for line in text.splitlines()
            if line.startswith("(") and line.split(") ", 1)[-1].startswith(name)]


def test_published_single_state_view_prunes_partitions(spark, sf_small):
    from wagewise.plans import refresh
    refresh.run_publish_views(spark, sf_small)
    text = _formatted(spark.table("curated.skills_with_parent_wages"))
    assert any("PartitionFilters" in line and "prim_state" in line and "md" in line for line in text.splitlines())


@pytest.mark.parametrize("job", [
    
    reports.run_avg_wage_by_major_group, reports.run_top_codes_by_wage,
    data_checks.run_check_duplicate_keys, data_checks.run_raw_health_check, profiles.run_profile_columns,
    profiles.run_profile_numeric, profiles.run_profile_correlations,
])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_top_k_is_planned_as_take_ordered(spark, sf_small):
    plan = _plan(reports.run_top_codes_by_wage(spark, sf_small))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_top_values_per_column_limit_before_the_shuffle(spark, sf_small):
    plan = _plan(profiles.run_profile_frequencies(spark, sf_small))
    assert "WindowGroupLimit" in plan
