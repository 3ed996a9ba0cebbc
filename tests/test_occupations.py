"""Wage history, employment totals against their details, and codes recovered from titles."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.oracle import assert_frames_close, assert_same_rows
from wagewise.plans import history, occupations
from wagewise.plans.revisions import clean_wage_rows, latest_versions
from wagewise.schema import CURATED_WAGE_COLUMNS, WAGE_KEY, WAGE_SHEET_COLUMNS
from wagewise.sources.tables import read_wages

CASES = [
    (history.run_wage_history, history.WAGE_HISTORY_SQL),
    (occupations.run_reconcile_occupation_totals, occupations.RECONCILE_OCCUPATION_TOTALS_SQL),
    (occupations.run_repair_occupation_codes, occupations.REPAIR_OCCUPATION_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def landed(spark, rows):
    """Landed wage rows from dicts; columns left out are NULL."""
    schema = ", ".join(["source_file string", "sheet_row int", "loaded_at timestamp", *[f"{c} string" for c in WAGE_SHEET_COLUMNS]])
    names = ["source_file", "sheet_row", "loaded_at", *WAGE_SHEET_COLUMNS]
    return clean_wage_rows(spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema))


def test_a_late_file_corrects_the_past(spark):
    def row(day, file, wage, sheet_row=2):
        return {"source_file": file, "sheet_row": sheet_row, "loaded_at": datetime(2024, 1, day), "occ_code": " 29-1141", "area": None, "a_mean": wage}
    first = [row(1, "a", "100"), row(9, "b", "120"), row(12, "c", "120 ")]
    late = [row(5, "d", "110"), row(5, "d", "111", 3), row(5, "a", "999")]

    def periods(rows):
        return [(r.version, r.a_mean, r.valid_from.day, r.valid_to and r.valid_to.day)
                for r in history.wage_history(landed(spark, rows)).orderBy("version").collect()]
    assert periods(first) == [(1, 100.0, 1, 9), (2, 120.0, 9, None)]
    assert periods(first + late) == periods(late[::-1] + first + late) == [(1, 100.0, 1, 5), (2, 111.0, 5, 9), (3, 120.0, 9, None)]


def test_open_periods_hold_the_latest_versions(spark, sf_small):
    cleaned = clean_wage_rows(read_wages(spark, sf_small))
    columns = list(dict.fromkeys([*WAGE_KEY, *CURATED_WAGE_COLUMNS]))
    assert_frames_close(history.wage_history(cleaned).where("valid_to IS NULL").select(*columns), latest_versions(cleaned).select(*columns))


def test_totals_without_details_and_details_without_totals(spark):
    rows = [("00-0000", "100"), ("29-0000", "*"), ("11-0000", "7"), ("29-1141", "30"), ("29-1151", None), ("29-1141.01", "5"), ("35-2014", "9"), ("00-1234", "1")]
    found = occupations.reconcile_occupation_totals(latest_versions(landed(spark, [
        {"source_file": "a", "sheet_row": i, "loaded_at": datetime(2024, 1, 1), "occ_code": code, "tot_emp": n} for i, (code, n) in enumerate(rows)])))
    assert sorted((r.occ_code, r.published_emp, r.detailed_emp, r.gap, r.detailed_rows, r.missing_rows) for r in found.collect()) == [
        ("00-0000", 100.0, 40.0, 60.0, 4, 1), ("11-0000", 7.0, None, None, 0, 0), ("29-0000", None, 30.0, None, 2, 1)]


def test_a_title_with_two_codes_repairs_nothing(spark):
    rows = [("29-1141", "Nurses"), ("29-1141", "NURSES "), ("11-1011", "Chiefs"), ("11-1012", "chiefs"), ("291141", " nurses"), (None, "Chiefs"), ("x", None), ("y", "new")]
    found = occupations.repair_occupation_codes(landed(spark, [
        {"source_file": "a", "sheet_row": i, "occ_code": code, "occ_title": title} for i, (code, title) in enumerate(rows)]))
    assert sorted((r.sheet_row, r.candidates, r.repaired_code) for r in found.collect()) == [(4, 1, "29-1141"), (5, 2, None), (6, 0, None), (7, 0, None)]
