"""Industry wages and location quotients by hand-worked rows, and over the landed tables."""

from __future__ import annotations

from wagewise.plans import industries


def test_industry_wages_against_all_industries(spark):
    rows = spark.createDataFrame([
        ("11-1011", "chiefs", "000000", 100.0, 50.0, 5.0), ("11-1011", "chiefs", "000000", 300.0, 70.0, None),
        ("11-1011", "chiefs", "61", 50.0, 80.0, None), ("11-1011", "chief", "61", 150.0, 100.0, 8.0), ("11-1011", "chief", "61", None, 1.0, 1.0),
        ("13-2011", "accountants", "61", 10.0, 30.0, 3.0), ("00-0000", "all", "61", 1.0, 1.0, 1.0), (None, "lost", "61", 1.0, 1.0, 1.0),
    ], "occ_code string, occ_title string, naics string, tot_emp double, a_mean double, h_mean double")
    found = {r.occ_code: tuple(r)[2:] for r in industries.industry_wage_premium(rows).collect()}
    assert found == {"11-1011": ("chief", 200.0, 95.0, 8.0, 65.0, 5.0, 30.0, 3.0, 1.46, 1.6),
                     "13-2011": ("accountants", 10.0, 30.0, 3.0, None, None, None, None, None, None)}


def test_states_are_ranked_by_their_weighted_quotient(spark):
    rows = spark.createDataFrame([
        ("1", "md", 1.0, 100.0), ("1", "md", 2.0, 200.0), ("1", "ca", 1.6667, 10.0), ("1", "az", 0.5, 10.0), ("1", "tx", None, 10.0),
        ("1", "tx", 9.0, None), ("1", "us", 9.0, 10.0), ("1", None, 9.0, 10.0), ("1", "ny", 3.0, 0.0)], "occ_code string, prim_state string, loc_quotient double, tot_emp double")
    found = [tuple(r) for r in industries.location_quotient_leaders(rows, k=2).orderBy("rank").collect()]
    assert found == [("1", "ca", 1, 1.6667, 10.0), ("1", "md", 2, 1.6667, 300.0)]


def test_over_landed_rows(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert industries.run_industry_wage_premium(spark, folder).collect() is not None
        assert industries.run_location_quotient_leaders(spark, folder).where("rank > 10").isEmpty()
