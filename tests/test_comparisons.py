"""Pay factors against direct solutions, and similar occupations against comparing all pairs."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.oracle import assert_same_rows
from wagewise.operators import neighbours
from wagewise.operators.models import level_effects
from wagewise.plans import comparisons
from wagewise.plans.layers import curated_wages
from wagewise.plans.revisions import clean_wage_rows, latest_versions
from wagewise.schema import WAGE_KEY
from wagewise.sources.tables import read_wages


def solved(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Effects that minimise squared errors plus squared effects, with a free constant."""
    design = np.column_stack([np.ones(len(values)), columns])
    penalty = np.eye(design.shape[1])
    penalty[0, 0] = 0
    return np.linalg.solve(design.T @ design + penalty, design.T @ values)[1:]


def test_wage_levels_equal_a_direct_solution(spark, sf_small):
    latest = latest_versions(clean_wage_rows(read_wages(spark, sf_small)))
    rows = [r for r in latest.select(*WAGE_KEY, "a_mean").collect() if r.a_mean and r.a_mean > 0 and None not in r[:4]]
    levels = sorted({(f, r[f]) for r in rows for f in WAGE_KEY})
    place = {level: i for i, level in enumerate(levels)}
    columns = np.zeros((len(rows), len(levels)))
    for i, r in enumerate(rows):
        columns[i, [place[f, r[f]] for f in WAGE_KEY]] = 1
    expected = dict(zip(levels, np.exp(solved(columns, np.log([r.a_mean for r in rows])))))
    found = comparisons.like_for_like_wage_levels(latest).collect()
    assert {(r.factor, r.code) for r in found} == set(levels)
    for r in found:
        assert r.rows == columns[:, place[r.factor, r.code]].sum()
        assert r.pay_factor == pytest.approx(expected[r.factor, r.code], rel=1e-6)


def test_equal_values_have_no_effects_and_no_rows_give_none(spark):
    rows = spark.createDataFrame([("a", "x", 2.0), ("b", "x", 2.0)], "f string, g string, value double")
    assert [r.effect for r in level_effects(rows, ["f", "g"], "value").collect()] == [0.0, 0.0, 0.0]
    assert level_effects(rows.limit(0), ["f", "g"], "value").count() == 0


def _inputs(spark, data_dir):
    wages, skills = defaultdict(lambda: [0.0, 0.0]), comparisons.importance_ratings(comparisons._curated_skills(spark, data_dir)).collect()
    for r in curated_wages(spark, data_dir).select("occ_code", "a_mean", "tot_emp").collect():
        if None not in tuple(r):
            wages[r.occ_code][0] += r.a_mean * r.tot_emp
            wages[r.occ_code][1] += r.tot_emp
    return {c: a / b for c, (a, b) in wages.items() if b and a / b > 0}, skills


def _means(pairs):
    sums = defaultdict(lambda: defaultdict(list))
    for code, element, value in pairs:
        sums[code][element].append(value)
    return {code: {e: sum(v) / len(v) for e, v in ratings.items()} for code, ratings in sums.items()}


def test_skill_factors_equal_a_direct_solution(spark, sf_small):
    wages, skills = _inputs(spark, sf_small)
    ratings = {c: r for c, r in _means((s.onet_soc_code.split(".")[0], s.element_id, s.data_value) for s in skills if s.onet_soc_code).items() if c in wages}
    elements = sorted({e for r in ratings.values() for e in r})
    table = np.array([[r.get(e, math.nan) for e in elements] for r in ratings.values()])
    held = (~np.isnan(table)).sum(0)
    expected = np.exp(solved(np.where(np.isnan(table), np.nanmean(table, 0), table), np.log([wages[c] for c in ratings])))
    found = {r.element_id: r for r in comparisons.run_skill_pay_factors(spark, sf_small).collect()}
    assert sorted(found) == elements
    for element, factor, n in zip(elements, expected, held):
        assert found[element].pay_factor == pytest.approx(factor, rel=1e-8) and found[element].occupations == n
        assert found[element].element_name == min(s.element_name for s in skills if s.element_id == element and s.element_name)


@pytest.mark.parametrize("block", [4096, 50])
def test_related_occupations_equal_comparing_all_pairs(spark, sf_small, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    wages, skills = _inputs(spark, sf_small)
    ratings = _means((s.onet_soc_code, s.element_id, s.data_value) for s in skills if s.onet_soc_code and len(s.onet_soc_code) == 10 and s.onet_soc_code[7] == ".")
    expected = {}
    for code, own in ratings.items():
        near = []
        for other, theirs in ratings.items():
            shared = own.keys() & theirs.keys()
            if other != code and shared:
                distance = math.sqrt(sum((own[e] - theirs[e]) ** 2 for e in sorted(shared)) / len(shared))
                near.append((round(distance, 9), other, len(shared)))
        for rank, (distance, other, shared) in enumerate(sorted(near)[:10], 1):
            pay = [wages.get(c.split(".")[0]) for c in (other, code)]
            expected[code, other] = rank, distance, shared, pay[0] / pay[1] if all(pay) else None
    found = {(r.onet_soc_code, r.related_code): r for r in comparisons.run_related_occupations(spark, sf_small).collect()}
    assert found.keys() == expected.keys()
    for key, (rank, distance, shared, ratio) in expected.items():
        assert (found[key]["rank"], found[key].shared_skills) == (rank, shared)
        assert found[key].distance == pytest.approx(distance, abs=1e-8) and found[key].wage_ratio == (ratio and pytest.approx(ratio))


def test_ties_and_missing_ratings(spark):
    rows = spark.createDataFrame([("a", {"s": 1.0, "t": 2.0}), ("d", {"s": 2.0}), ("c", {"s": 0.0}), ("b", {"u": 1.0}), ("e", {"s": 1.0, "u": 1.0})],
                                 "code string, ratings map<string, double>")
    found = sorted((r.code, r["rank"], r.related, r.distance, r.shared) for r in neighbours.nearest(rows, 2).collect())
    assert found == [("a", 1, "e", 0.0, 1), ("a", 2, "c", 1.0, 1), ("b", 1, "e", 0.0, 1), ("c", 1, "a", 1.0, 1), ("c", 2, "e", 1.0, 1),
                     ("d", 1, "a", 1.0, 1), ("d", 2, "e", 1.0, 1), ("e", 1, "a", 0.0, 1), ("e", 2, "b", 0.0, 1)]
    assert neighbours.nearest(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_state_skill_demand_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(comparisons.run_state_skill_demand(spark, data_dir), data_dir, comparisons.STATE_SKILL_DEMAND_SQL)


def test_wages_are_estimated_from_similar_occupations_that_have_one(spark):
    skills = [("11-1011.00", "s", 1.0), ("11-1012.00", "s", 2.0), ("11-1013.00", "s", 2.5), ("11-1014.00", "s", 2.4), ("11-1015.00", "t", 1.0)]
    rated = spark.createDataFrame([(c, e, "im", v) for c, e, v in skills], "onet_soc_code string, element_id string, scale_id string, data_value double")
    wages = spark.createDataFrame([("11-1011", 100.0, 1.0), ("11-1011", 200.0, 3.0), ("11-1012", 50.0, 2.0), ("11-1014", None, 5.0)], "occ_code string, a_mean double, tot_emp double")
    found = sorted(map(tuple, comparisons.complete_occupation_wages(wages, rated, donors=1).collect()))
    assert found == [("11-1011.00", 175.0, False, 0), ("11-1012.00", 50.0, False, 0), ("11-1013.00", 50.0, True, 1), ("11-1014.00", 50.0, True, 1), ("11-1015.00", None, True, 0)]
    assert comparisons.complete_occupation_wages(wages, rated).where("onet_soc_code = '11-1013.00'").first().annual_wage == 112.5
