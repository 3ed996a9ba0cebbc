"""Work that must grow no faster than the tables: what is moved between tasks, and how often a table is read."""

from __future__ import annotations

import re

import pytest

from wagewise.operators import checks, profiling
from wagewise.plans import comparisons, data_checks, history, occupations, profiles, refresh, revisions
from wagewise.sources.csv_io import write_csv
from wagewise.sources.tables import read_wages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def grouped_columns(df) -> str:
    return " ".join(re.findall(r"Aggregate\(keys=\[(.*?)\], functions", plan_of(df)))


def test_large_csv_folders_are_read_by_several_tasks(spark, scratch_dir):
    write_csv(spark.range(300_000).coalesce(1), f"{scratch_dir}/large-csv")
    assert len(spark.read.text(f"{scratch_dir}/large-csv").inputFiles()) == 2


def test_layer_exports_are_compressed(spark, sf_small, monkeypatch, scratch_dir):
    monkeypatch.setattr(refresh, "new_run_folder", lambda *_: f"{scratch_dir}/layer-csv")
    rows = refresh.build_raw_skill_layer(spark, sf_small).count()
    read = spark.read.option("header", True).csv(f"{scratch_dir}/layer-csv")
    assert all(name.endswith(".csv.gz") for name in read.inputFiles())
    assert read.count() == rows


def test_layer_tables_are_compressed_with_zstd(spark, sf_small):
    assert all(name.endswith(".zstd.parquet") for name in refresh.build_raw_skill_layer(spark, sf_small).inputFiles())


@pytest.mark.parametrize("job", [
    lambda wages: checks.check_duplicate_keys(wages, ["area"]),
    lambda wages: data_checks.health_scorecard(wages, "w", "occ_code", ["area"], ["a_mean"]),
    profiling.profile_overview,
    lambda wages: revisions.revision_audit(revisions.clean_wage_rows(wages)),
], ids=["duplicate_keys", "health", "overview", "audit"])
def test_whole_rows_are_compared_without_moving_them(spark, sf_small, job):
    assert "occ_title" not in grouped_columns(job(read_wages(spark, sf_small)))


def test_row_digest_tells_null_and_shifted_values_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)], "x string, y string")
    assert rows.select(checks.row_digest(["x", "y"]).alias("d")).distinct().count() == 4


@pytest.mark.parametrize("job", [profiling.profile_numeric, profiling.profile_histogram, profiling.profile_alerts, profiling.profile_correlations])
def test_number_profiles_read_the_table_once(spark, scratch_dir, job):
    path = f"{scratch_dir}/numbers-{job.__name__}"
    spark.range(50).selectExpr("double(id) a", "double(id % 7) b").write.parquet(path)
    assert "numbers-" not in plan_of(job(spark.read.parquet(path), ["a", "b"]))


def test_report_sections_share_one_count_of_the_values(spark, scratch_dir):
    path = f"{scratch_dir}/report-rows"
    spark.range(50).selectExpr("id", "string(id % 7) a", "string(id % 5) b").write.parquet(path)
    report = profiles.profile_table(spark.read.parquet(path), "t", ["id"], ["a", "b"])
    # Only the missing patterns and both ends of the sample still read the table; a plan prints the subquery for each end twice.
    assert plan_of(report).count("report-rows") == 1 + 2 * (1 + 2)
    # No row is repeated, so one of the 11 sections is empty.
    assert report.select("section").distinct().count() == 10


@pytest.mark.parametrize("section", [
    profiling.profile_columns, lambda df, **known: profiling.profile_columns(df, approx=True, **known), profiling.profile_types, profiling.profile_frequencies,
    lambda df, **known: profiling.profile_text(df, ["a", "b", "c"], **known),
    lambda df, **known: profiling.profile_overview(df, **known, **({"repeated": profiling.profile_duplicate_rows(df)} if known else {}))],
    ids=["columns", "approx_columns", "types", "frequencies", "text", "overview"])
def test_sections_are_the_same_from_counted_values(spark, monkeypatch, section):
    monkeypatch.setattr(profiling, "BYTES_AT_ONCE", 1)
    rows = spark.createDataFrame([(" x", "1", None, 1.5), ("x", "2", None, None), ("\u00e9t\u00e9", "2", None, 0.1), ("", None, None, 0.1), ("x", "2", None, None)] * 3,
                                 "a string, b string, c string, d double")
    assert sorted(map(str, section(rows, counts=profiling.value_counts(rows)).collect())) == sorted(map(str, section(rows).collect()))


def test_history_moves_its_rows_once(spark, sf_small):
    versions = history.wage_history(revisions.clean_wage_rows(read_wages(spark, sf_small)))
    assert plan_of(versions).count("Exchange hashpartitioning") == 1


def test_versions_are_compared_only_after_their_rows_have_moved(spark, sf_small):
    plan = plan_of(revisions.latest_versions(revisions.clean_wage_rows(read_wages(spark, sf_small))))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_one_merged_batch_is_returned_as_it_is(spark, sf_small, scratch_dir):
    store = revisions.RevisionStore(spark, f"{scratch_dir}/one-batch")
    store.merge(read_wages(spark, sf_small))
    assert "max(struct(" not in plan_of(store.current())


@pytest.mark.parametrize("module, job, needed", [
    (comparisons, "like_for_like_wage_levels", {"a_mean"}), (comparisons, "state_skill_demand", {"prim_state", "tot_emp"}),
    (occupations, "reconcile_occupation_totals", {"tot_emp"})])
def test_latest_versions_carry_only_what_is_used(spark, sf_small, monkeypatch, module, job, needed):
    monkeypatch.setattr(module, job, lambda latest, *_: latest)
    latest = getattr(module, f"run_{job}")(spark, sf_small)
    assert set(latest.columns) == {*revisions.WAGE_KEY, *needed, "source_file", "loaded_at"}
