"""Star schema, pooled percentiles and career paths."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from wagewise.operators.paths import best_reachable
from wagewise.plans import comparisons, star_schema, wage_distribution
from wagewise.plans.revisions import clean_wage_rows, latest_versions
from wagewise.sources.tables import read_wages


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_code_titles_match_reference_sql_and_cover_the_facts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = star_schema.run_build_star_schema(spark, data_dir)
    assert_same_rows(found, data_dir, star_schema.CODE_TITLES_SQL)
    facts = spark.table(star_schema.FACTS_TABLE)
    assert "occ_title" not in facts.columns
    assert facts.count() == latest_versions(clean_wage_rows(read_wages(spark, data_dir))).count()
    for code, (_, table) in star_schema.DIMENSIONS.items():
        codes = spark.table(table)
        assert codes.count() == codes.select("code").distinct().count()
        assert facts.where(f"{code} IS NOT NULL").join(codes, facts[code] == codes.code, "left_anti").isEmpty()


def test_commonest_title_wins_and_ties_go_to_the_smallest(spark):
    rows = [("f", 1, "A1", " Cooks"), ("f", 1, "A1", " Cooks"), ("f", 2, "a1", "Bakers"), ("f", 3, "b2 ", "x"), ("f", 4, "b2", "Y"), ("f", 5, "B2", "y "),
            ("f", 6, "c3", None), ("f", 7, None, "z")]
    landed = spark.createDataFrame([(f, n, c, t, None, None, None, None) for f, n, c, t in rows],
                                   "source_file string, sheet_row int, occ_code string, occ_title string, area string, area_title string, naics string, naics_title string")
    found = sorted(map(tuple, star_schema.code_titles(landed).collect()))
    assert found == [("occ_code", "a1", "bakers", 2, 2), ("occ_code", "b2", "y", 2, 3), ("occ_code", "c3", None, 0, 1)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_pooled_percentiles_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(wage_distribution.run_pooled_wage_percentiles(spark, data_dir), data_dir, wage_distribution.POOLED_WAGE_PERCENTILES_SQL)


def test_pooled_percentiles_of_workers(spark):
    top = float("nan")
    rows = [("cooks", "md", 3.0, 10.0, 20.0, 30.0, 40.0, 50.0), ("bakers", "md", 10.0, 1.0, 2.0, 3.0, top, top), ("bakers", "md", 30.0, 3.0, 4.0, 5.0, 6.0, 7.0),
            ("clerks", "md", 5.0, None, 2.0, 3.0, 4.0, 5.0), ("clerks", None, 5.0, 1.0, 2.0, 3.0, 4.0, 5.0), ("clerks", "va", 0.0, 1.0, 2.0, 3.0, 4.0, 5.0),
            ("judges", "va", 0.1, 1.0, top, top, top, top), ("owners", "va", 1e30, 1.0, 2.0, 3.0, 4.0, 5.0)]
    latest = spark.createDataFrame(rows, "occ_code string, prim_state string, tot_emp double, " + ", ".join(f"{c} double" for c in wage_distribution.WORKERS_OF_40))
    found = {r.occ_code: tuple(r)[2:] for r in wage_distribution.pooled_percentiles(latest).collect()}
    workers = sorted([1.0] * 7 + [2.0] * 8 + [3.0] * 10 + [1e9] * 15 + 3 * ([3.0] * 7 + [4.0] * 8 + [5.0] * 10 + [6.0] * 8 + [7.0] * 7))
    bakers = [workers[len(workers) * p // 100 - 1] for p in (10, 25, 50, 75, 90)]
    assert found == {"cooks": (3.0, 10.0, 20.0, 30.0, 40.0, 50.0), "bakers": (40.0, *[None if w == 1e9 else w for w in bakers]), "judges": (0.1, 1.0, None, None, None, None)}


def best_ends(moves: set[tuple[str, str]], value: dict[str, float]) -> dict[str, tuple[str, int]]:
    """Best end and fewest moves of each code, by walking outwards from it."""
    found = {}
    for start in value:
        near, distance, steps = {start}, {}, 0
        while near:
            steps += 1
            near = {b for a, b in moves if a in near and b not in distance}
            distance |= dict.fromkeys(near, steps)
        if distance:
            best = min(distance, key=lambda c: (-value[c], distance[c], c))
            found[start] = best, distance[best]
    return found


def test_best_end_of_moves(spark):
    value = {"a": 1.0, "b": 2.0, "c": 3.0, "d": 9.0, "e": 9.0, "f": 4.0, "g": 5.0}
    moves = {("a", "b"), ("b", "c"), ("c", "e"), ("a", "f"), ("f", "d"), ("b", "g")}
    ends = best_reachable(spark.createDataFrame(sorted(moves), "code string, next string"), spark.createDataFrame(sorted(value.items()), "code string, value double"))
    assert {r.code: (r.best, r.moves) for r in ends.collect()} == best_ends(moves, value)
    assert {r.code: r.path for r in ends.collect()}["a"] == ["a", "f", "d"]
    assert best_reachable(spark.createDataFrame([], "code string, next string"), spark.createDataFrame([], "code string, value double")).count() == 0


def test_career_paths_equal_walking_all_moves(spark, sf_small):
    curated, skills = comparisons.curated_wages(spark, sf_small), comparisons._curated_skills(spark, sf_small)
    wages = {r.occ_code: r.wage for r in comparisons.occupation_wages(curated).where("wage > 0").collect()}
    related = comparisons.related_occupations(curated, skills).collect()
    value = {c: wages[c[:7]] for r in related for c in (r.onet_soc_code, r.related_code) if c[:7] in wages}
    moves = {(r.onet_soc_code, r.related_code) for r in related if value.get(r.onet_soc_code, 1e99) < value.get(r.related_code, 0)}
    expected = best_ends(moves, value)
    found = comparisons.run_career_paths(spark, sf_small).collect()
    assert {r.onet_soc_code: (r.best_code, r.moves) for r in found} == expected
    for r in found:
        assert (r.path[0], r.path[-1], len(r.path)) == (r.onet_soc_code, r.best_code, r.moves + 1) and set(zip(r.path, r.path[1:])) <= moves
        assert r.wage_ratio == pytest.approx(value[r.best_code] / value[r.onet_soc_code])
