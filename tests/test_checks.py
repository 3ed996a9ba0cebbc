"""Data checks, the health scorecard and wage revisions."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from wagewise.plans import data_checks, revisions
from wagewise.schema import WAGE_KEY, WAGE_MEASURES

CASES = [
    (data_checks.run_check_code_pattern, data_checks.CHECK_CODE_PATTERN_SQL),
    (data_checks.run_check_duplicate_keys, data_checks.CHECK_DUPLICATE_KEYS_SQL),
    (data_checks.run_check_duplicate_skill_keys, data_checks.CHECK_DUPLICATE_SKILL_KEYS_SQL),
    (data_checks.run_check_non_numeric, data_checks.CHECK_NON_NUMERIC_SQL),
    (revisions.run_revision_audit, revisions.REVISION_AUDIT_SQL),
    (revisions.run_upsert_wage_revisions, revisions.UPSERT_WAGE_REVISIONS_SQL),
    (revisions.run_revision_wage_changes, revisions.REVISION_WAGE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_check_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_health_scorecard_by_brute_force(spark, sf_mid):
    got = {(r.table_name, r.check_name): (r.failing_rows, r.rows)
           for r in data_checks.run_raw_health_check(spark, sf_mid).collect()}
    measures = " OR ".join(
        f"(trim(lower({c}), {data_checks.WHITESPACE_SQL}) <> '' AND NOT "
        f"regexp_full_match(trim(lower({c}), {data_checks.WHITESPACE_SQL}), '{data_checks.NUMBER_REGEX_SQL}'))"
        for c in WAGE_MEASURES)
    key = ", ".join(WAGE_KEY)
    _, [(n, bad, nonnum)] = duckdb_rows(sf_mid, f"""
        SELECT count(*), count(*) FILTER (WHERE NOT coalesce(regexp_full_match(lower(occ_code),
               '[0-9]{{2}}-[0-9]{{4}}([.][0-9]{{2}})?'), false)),
               count(*) FILTER (WHERE coalesce({measures}, false)) FROM wage_estimates""")
    lowered = "SELECT " + ", ".join(
        f"lower({c}) AS {c}" if c not in ("sheet_row", "loaded_at") else c
        for c in spark.read.parquet(f"{sf_mid}/wage_estimates.parquet").columns) + " FROM wage_estimates"
    _, [(distinct,)] = duckdb_rows(sf_mid, f"SELECT count(*) FROM (SELECT DISTINCT * FROM ({lowered}))")
    _, [(dup_key,)] = duckdb_rows(sf_mid, f"""SELECT coalesce(sum(k), 0) FROM (SELECT count(*) k FROM ({lowered})
                                              GROUP BY {key} HAVING count(*) >= 2)""")
    assert got[("wage_estimates", "bad_code")] == (bad, n)
    assert got[("wage_estimates", "non_numeric")] == (nonnum, n)
    assert got[("wage_estimates", "duplicate_row")] == (n - distinct, n)
    assert got[("wage_estimates", "duplicate_key")] == (dup_key, n)
    assert {k[1] for k in got if k[0] == "skill_ratings"} == {"bad_code", "duplicate_row", "duplicate_key"}


def test_revision_store_is_order_and_batch_independent(spark, sf_small, tmp_path):
    landed = spark.read.parquet(f"{sf_small}/wage_estimates.parquet")
    expected = sorted(map(tuple, revisions.latest_versions(revisions.clean_wage_rows(landed)).collect()))
    files = sorted(r.source_file for r in landed.select("source_file").distinct().collect())
    # Late files first, in three batches, with the middle batch merged twice.
    batches = [files[len(files) // 2:], files[: len(files) // 4], files[len(files) // 4: len(files) // 2]]
    store = revisions.RevisionStore(spark, str(tmp_path / "store"))
    for names in batches:
        store.merge(landed.where(landed.source_file.isin(names)))
    store.merge(landed.where(landed.source_file.isin(batches[1])), batch_id=1)
    assert sorted(map(tuple, store.current().collect())) == expected
    # Merging everything again skips the merged files and changes nothing.
    store.merge(landed)
    assert sorted(map(tuple, store.current().collect())) == expected
    nulls = revisions.clean_wage_rows(landed).where("occ_code IS NULL").count()
    quarantined = store.quarantined()
    assert (0 if quarantined is None else quarantined.select("source_file", "sheet_row").distinct().count()) == \
        revisions.clean_wage_rows(landed).where("occ_code IS NULL").select("source_file", "sheet_row").distinct().count()
    assert nulls == 0 or quarantined is not None


def test_merging_a_file_in_two_batches_gives_the_same_table(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/wage_estimates.parquet")
    whole = revisions.RevisionStore(spark, str(tmp_path / "whole"))
    whole.merge(rows)
    halves = revisions.RevisionStore(spark, str(tmp_path / "halves"))
    halves.merge(rows.where("sheet_row % 2 = 0"))
    halves.merge(rows.where("sheet_row % 2 = 1"))
    assert halves.current().exceptAll(whole.current()).isEmpty() and whole.current().exceptAll(halves.current()).isEmpty()
