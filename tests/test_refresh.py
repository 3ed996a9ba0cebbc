"""Catalog layers, published views and the end-to-end refresh."""

from __future__ import annotations

from collections import Counter

import pytest
from wagewise.plans import refresh
from wagewise.plans.layers import curated_wages


def _rows(df, digits=6):
    return Counter(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_refresh_builds_tables_views_and_is_rerunnable(spark, sf_small):
    first = {(r.layer, r.table_name): r.rows for r in refresh.run_refresh_all_layers(spark, sf_small).collect()}
    landed = spark.read.parquet(f"{sf_small}/wage_estimates.parquet").count()
    skills = spark.read.parquet(f"{sf_small}/skill_ratings.parquet").count()
    assert first[("raw", "wage_estimates")] == landed == first[("curated", "wages")]
    assert first[("raw", "skill_ratings")] == skills == first[("curated", "skills")]
    assert set(refresh.VIEWS) <= {name for layer, name in first if layer == "curated"}
    again = {(r.layer, r.table_name): r.rows for r in refresh.run_refresh_all_layers(spark, sf_small).collect()}
    assert again == first
    assert spark.table("raw.wage_estimates").count() == landed
