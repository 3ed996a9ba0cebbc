"""The four analysis views and their variants against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from wagewise.plans import area_gaps
from wagewise.schema import PARENT_METRIC_MEASURES, STATE_AVERAGE_NAMES


def _wages(spark, rows):
    """Curated wage rows from (code, title, state, employment, annual, hourly, annual flag); other measures are NULL."""
    named = ["occ_code", "occ_title", "prim_state", "tot_emp", "a_mean", "h_mean", "annual"]
    texts = {"occ_code", "occ_title", "prim_state", "annual", "hourly"}
    others = [c for c in dict.fromkeys([*STATE_AVERAGE_NAMES, *PARENT_METRIC_MEASURES, "hourly"]) if c not in named]
    schema = ", ".join(f"{c} {'string' if c in texts else 'double'}" for c in [*named, *others])
    return spark.createDataFrame([(*r, *[None] * len(others)) for r in rows], schema)


WAGES = [
    ("11-1011", "chiefs", "md", 100.0, 50.0, 5.0, "true"), ("11-1011", "chief executives", "md", 300.0, 70.0, None, "true"),
    ("11-1011", "chiefs", "ca", 100.0, 100.0, 9.0, None), ("11-1011", "chiefs", "ca", None, 40.0, 1.0, None),
    ("00-0000", "all", "md", 900.0, 60.0, 6.0, None), (None, "lost", "md", 5.0, 1.0, 1.0, None),
]


def test_area_type_wage_gap_matches_reference_sql(spark, sf_mid):
    assert_same_rows(area_gaps.run_area_type_wage_gap(spark, sf_mid), sf_mid, area_gaps.AREA_TYPE_WAGE_GAP_SQL)
