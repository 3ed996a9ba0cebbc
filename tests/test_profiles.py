"""Profile sections against reference SQL or a pandas brute force over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from wagewise.operators import profiling as prof
from wagewise.operators import stats
from wagewise.operators.stats import MOST_VALUE_COUNTS, cramers_v, exact_quantiles, pairwise_spearman, value_positions
from wagewise.plans import profiles
from wagewise.plans.layers import curated_wages
from wagewise.plans.sql_common import CURATED_WAGES_SQL
from wagewise.schema import CATEGORICAL_WAGE_COLUMNS, WAGE_MEASURES

SQL_CASES = [
    (profiles.run_profile_frequencies, profiles.PROFILE_FREQUENCIES_SQL),
    (profiles.run_profile_text, profiles.PROFILE_TEXT_SQL),
    (profiles.run_profile_words, profiles.PROFILE_WORDS_SQL),
    (profiles.run_profile_numeric, profiles.PROFILE_NUMERIC_SQL),
    (profiles.run_profile_correlations, profiles.PROFILE_CORRELATIONS_SQL),
    (profiles.run_profile_types, profiles.PROFILE_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_profile_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql, digits=5)


def _curated_pandas(data_dir):
    cols, rows = duckdb_rows(data_dir, CURATED_WAGES_SQL)
    return pd.DataFrame(rows, columns=cols)


def test_exact_quantiles_on_small_rows_with_ties(spark):
    values = [5.0, 1.0, 1.0, 3.0, None, 9.0, 9.0, 9.0, 2.5, -4.0, 7.0]
    df = spark.createDataFrame([("x", v) for v in values] + [("y", 2.0)], "column_name string, value double")
    got = {r.column_name: r for r in exact_quantiles(df, "column_name", "value", [0.05, 0.5, 0.95],
                                                    ["p05", "p50", "p95"]).collect()}
    x = np.array([v for v in values if v is not None])
    for name, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
        assert got["x"][name] == pytest.approx(float(np.quantile(x, p)))
        assert got["y"][name] == 2.0


def test_value_positions_match_a_sort(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(0, 500, size=3000).astype(float)
    pdf = pd.Series(vals).value_counts().rename_axis("v").reset_index(name="n")
    pdf["g"] = "a"
    df = spark.createDataFrame(pdf[["g", "v", "n"]])
    got = {r.v: r.below for r in value_positions(df, ["g"], "v", "n", buckets=16).collect()}
    for v in pdf["v"]:
        assert got[v] == int((vals < v).sum())


@pytest.mark.parametrize("most_counts", [MOST_VALUE_COUNTS, 0])
def test_spearman_matches_pandas(spark, sf_small, most_counts):
    cur = _curated_pandas(sf_small)
    cols = ["tot_emp", "a_mean", "h_mean", "pct_total", "pct_rpt"]
    got = {(r.column_a, r.column_b): r for r in
           pairwise_spearman(curated_wages(spark, sf_small).select(*cols), cols, most_counts).collect()}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = cur[[a, b]].dropna().astype(float)
            row = got[(a, b)]
            assert row.n == len(both)
            ra, rb = both[a].rank(method="average"), both[b].rank(method="average")
            if len(both) < 2 or ra.nunique() < 2 or rb.nunique() < 2:
                assert row.spearman is None
            else:
                assert row.spearman == pytest.approx(float(np.corrcoef(ra, rb)[0, 1]), abs=1e-9)


def test_spearman_of_ties_missing_and_constant_columns(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 2.0, 5.0, None), (3.0, -0.0, 5.0, 1.0), (None, 0.0, 5.0, None), (3.0, 7.0, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = {(r.column_a, r.column_b): (r.n, r.spearman) for r in pairwise_spearman(df, df.columns).collect()}
    ranks = [1, 2, 3.5, 3.5], [2.5, 2.5, 1, 4]
    assert found.pop(("a", "b")) == (4, pytest.approx(float(np.corrcoef(*ranks)[0, 1])))
    assert found == {("a", "c"): (3, None), ("a", "d"): (1, None), ("b", "c"): (4, None), ("b", "d"): (1, None), ("c", "d"): (1, None)}
    assert {(r.n, r.spearman) for r in pairwise_spearman(df.limit(0), df.columns).collect()} == {(0, None)}


def test_cramers_v_matches_contingency_table(spark, sf_mid):
    cat = profiles.categorical_view(spark.read.parquet(f"{sf_mid}/wage_estimates.parquet")).toPandas()
    got = {(r.column_a, r.column_b): r for r in cramers_v(spark.createDataFrame(cat), CATEGORICAL_WAGE_COLUMNS)
           .collect()}
    cols = CATEGORICAL_WAGE_COLUMNS
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = cat[[a, b]].dropna()
            table = pd.crosstab(both[a], both[b]).to_numpy().astype(float)
            row = got[(a, b)]
            assert row.n == len(both)
            k = min(table.shape) if table.size else 0
            if k < 2:
                assert row.v is None
                continue
            expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
            chi2 = ((table - expected) ** 2 / expected).sum()
            assert row.v == pytest.approx(math.sqrt(chi2 / (len(both) * (k - 1))), abs=1e-9)


def test_histogram_bins_by_hand(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0), (5.0, 5.0), (9.99, None), (None, None)], "a double, b double")
    rows = {(r.column_name, r.bin): r for r in prof.profile_histogram(df, ["a", "b"]).collect()}
    assert [rows[("a", b)]["count"] for b in range(1, 11)] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 2]
    assert rows[("a", 10)].upper == 10.0 and rows[("a", 1)].lower == 0.0
    assert rows[("b", 1)]["count"] == 3 and rows[("b", 1)].lower == rows[("b", 1)].upper == 5.0
    assert ("b", 2) not in rows


def test_overview_and_columns_by_brute_force(spark, odd_dir):
    wages = spark.read.parquet(f"{odd_dir}/wage_estimates.parquet")
    pdf = wages.toPandas()
    ov = prof.profile_overview(wages).first()
    assert ov.rows == len(pdf) and ov.columns == 35
    assert ov.missing_cells == int(pdf.isna().sum().sum())
    assert ov.duplicate_rows == len(pdf) - len(pdf.astype(str).drop_duplicates())
    cols = {r.column_name: r for r in prof.profile_columns(wages).collect()}
    approx = {r.column_name: r for r in prof.profile_columns(wages, approx=True).collect()}
    for i, c in enumerate(pdf.columns):
        exact = pdf[c].dropna().astype(str).nunique()
        assert cols[c].position == i + 1
        assert cols[c].nulls == int(pdf[c].isna().sum())
        assert cols[c].distinct == exact
        assert abs(approx[c].distinct - exact) <= max(1, 0.05 * exact)


def test_missing_patterns_and_alerts_run(spark, sf_small):
    cur = profiles.run_profile_missing_patterns(spark, sf_small).collect()
    assert sum(r.rows for r in cur) == spark.read.parquet(f"{sf_small}/wage_estimates.parquet").count()
    alerts = profiles.run_profile_alerts(spark, sf_small).collect()
    assert {r.alert for r in alerts} <= {"empty", "constant", "unique", "missing", "zeros", "skewed",
                                          "high_correlation"}
    assert any(r.alert == "high_correlation" and r.other_column for r in alerts)


def test_alerts_and_missing_patterns_by_hand(spark):
    rows = [(float(i), 2.0 * i, 0.0 if i < 5 else 1.0, None if i < 4 else 7.0, None) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    alerts = {(r.column_name, r.alert, r.other_column): r.value for r in prof.profile_alerts(df, ["a", "b", "c"]).collect()}
    assert {k: v for k, v in alerts.items() if k[1] != "high_correlation"} == {
        ("a", "unique", None): None, ("b", "unique", None): None, ("a", "zeros", None): 0.1, ("b", "zeros", None): 0.1,
        ("c", "zeros", None): 0.5, ("d", "constant", None): None, ("d", "missing", None): 0.4, ("e", "empty", None): None, ("e", "missing", None): 1.0}
    assert alerts["a", "high_correlation", "b"] == pytest.approx(1.0)
    patterns = {tuple(r.missing_columns): (r.rows, r.share) for r in prof.profile_missing_patterns(df).collect()}
    assert patterns == {("d", "e"): (4, 0.4), ("e",): (6, 0.6)}


def test_small_variations_correlate_and_constants_do_not(spark):
    # Only the row without a partner makes b large; within the pair's rows it varies little, and c not at all.
    rows = [(float(i), 1.0 + i * 5e-6, 3.1) for i in range(20)] + [(None, 1e3, 9e9)]
    found = {(r.column_a, r.column_b): r.pearson for r in prof.profile_correlations(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert found["a", "b"] == pytest.approx(1.0, abs=1e-3)
    assert found["a", "c"] is None


def test_repeated_rows_are_listed_once_with_their_count(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, "y"), (2, "y"), (2, "y")], "a int, b string")
    assert sorted(tuple(r) for r in prof.profile_duplicate_rows(df).collect()) == [(1, None, 2), (2, "y", 3)]


def test_numeric_approx_within_rank_error(spark, sf_mid):
    exact = {r.column_name: r for r in profiles.run_profile_numeric(spark, sf_mid).collect()}
    approx = {r.column_name: r for r in profiles.run_profile_numeric_approx(spark, sf_mid).collect()}
    cur = _curated_pandas(sf_mid)
    for c in WAGE_MEASURES:
        vals = np.sort(cur[c].dropna().to_numpy(dtype=float))
        n = len(vals)
        assert approx[c].mean == pytest.approx(exact[c].mean)
        for name, p in zip(prof.QUANTILE_NAMES, prof.QUANTILES):
            target = (n - 1) * p
            lo = np.searchsorted(vals, approx[c][name], side="left")
            hi = np.searchsorted(vals, approx[c][name], side="right") - 1
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_report_exactly_the_frequent_values(spark, sf_mid):
    got = {(r.column_name, r.value): r["count"] for r in profiles.run_profile_heavy_hitters(spark, sf_mid).collect()}
    pdf = spark.read.parquet(f"{sf_mid}/wage_estimates.parquet").toPandas()
    rows = len(pdf)
    expected = {}
    for c in pdf.columns:
        if pdf[c].dtype != object:
            continue
        for value, count in pdf[c].dropna().value_counts().items():
            if count >= 0.01 * rows:
                expected[(c, value)] = int(count)
    assert got == expected


def test_profile_sample_head_and_tail(spark, sf_small):
    sample = profiles.run_profile_sample(spark, sf_small)
    _, head = duckdb_rows(sf_small, "SELECT source_file, sheet_row FROM wage_estimates "
                                     "ORDER BY source_file, sheet_row LIMIT 10")
    _, tail = duckdb_rows(sf_small, "SELECT source_file, sheet_row FROM wage_estimates "
                                     "ORDER BY source_file DESC, sheet_row DESC LIMIT 10")
    rows = sample.collect()
    got_head = [(r.source_file, r.sheet_row) for r in sorted((r for r in rows if r.end == "head"), key=lambda r: r.rank)]
    got_tail = [(r.source_file, r.sheet_row) for r in sorted((r for r in rows if r.end == "tail"), key=lambda r: r.rank)]
    assert got_head == [tuple(r) for r in head] and got_tail == [tuple(r) for r in tail]
    assert sample.columns[:4] == ["end", "rank", "source_file", "sheet_row"]


def test_characters_and_histogram_pairs_by_brute_force(spark, sf_small):
    from collections import Counter

    pdf = spark.read.parquet(f"{sf_small}/wage_estimates.parquet").toPandas()
    got = {(r.column_name, r.rank): (r.character, r["count"])
           for r in profiles.run_profile_characters(spark, sf_small).collect()}
    for c in ("area_title", "naics_title", "occ_title"):
        counts = Counter(ch for v in pdf[c].dropna() for ch in v)
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [got[(c, i + 1)] for i in range(len(top))] == top

    cur = _curated_pandas(sf_small)
    cells = {(r.x_column, r.y_column, r.x_bin, r.y_bin): r["count"]
             for r in profiles.run_profile_histogram_pairs(spark, sf_small).collect()}
    for x, y in profiles.HISTOGRAM_PAIRS:
        both = cur[[x, y]].dropna().astype(float)

        def bins(s):
            lo, hi = s.min(), s.max()
            if lo == hi:
                return pd.Series(1, index=s.index)
            w = (hi - lo) / 10
            return np.clip(np.floor((s - lo) / w).astype(int) + 1, 1, 10)

        expected = Counter(zip(bins(both[x]), bins(both[y])))
        assert {(a, b): n for (xc, yc, a, b), n in cells.items() if (xc, yc) == (x, y)} == dict(expected)


def test_rank_limit_counts_values_not_their_patterns(spark, monkeypatch):
    """Values that occur beside many patterns of missing columns are still few, and are never expanded into pairs."""
    monkeypatch.setattr(stats, "spearman_of_pairs", None)
    rows = [tuple(float(i % 3 + c) if i >> c & 1 else None for c in range(4)) for i in range(64)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = {(r.column_a, r.column_b): r for r in stats.pairwise_spearman(df, df.columns, most_counts=12).collect()}
    assert found["a", "b"].n == 16
    assert found["a", "b"].spearman == pytest.approx(1.0)
