"""Lasting jobs over a table that is rewritten in place, and merges that add nothing."""

from __future__ import annotations

import os
import shutil

import pytest

from tests.oracle import assert_frames_close
from wagewise.plans import revisions
from wagewise.plans.ingest import wage_archive_rows
from wagewise.plans.layers import curated_wages
from wagewise.plans.revisions import clean_wage_rows, latest_versions
from wagewise.sources.tables import read_wages
from wagewise.streaming import jobs


def latest(spark, data_dir):
    return latest_versions(clean_wage_rows(read_wages(spark, data_dir)))


def test_merging_again_adds_no_batch_and_a_late_file_only_its_own_versions(spark, sf_small, tmp_path):
    wages = read_wages(spark, sf_small)
    files = sorted(r[0] for r in wages.select("source_file").distinct().collect())
    store = revisions.RevisionStore(spark, str(tmp_path / "store"))
    store.merge(wages.where(wages.source_file != files[0]))
    for _ in range(2):
        store.merge(wages)
    assert {r[0] for r in store.merged_files().select("batch").distinct().collect()} == {0, 1}
    log = spark.read.parquet(str(tmp_path / "store" / "log"))
    assert {r[0] for r in log.where("batch = 1").select("source_file").distinct().collect()} <= {files[0]}
    assert_frames_close(store.current(), latest(spark, sf_small))
