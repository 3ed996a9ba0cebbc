"""The run from landed files to linked wages: same tables after a stop at any step, and views that huge numbers don't stop."""

from __future__ import annotations

import pytest
from wagewise.plans import ingest
from wagewise.plans.layers import curated_wages
from wagewise.sources.workbooks import quarantine_reasons


class Stopped(Exception):
    pass


def test_an_ingest_runs_again_beside_the_files_of_a_stopped_one(spark, sf_small):
    first = ingest.run_ingest_wage_archives(spark, sf_small).count()
    folder = spark.sql("DESCRIBE NAMESPACE raw").where("info_name = 'Location'").first().info_value
    spark.sql("DROP TABLE raw.wage_sheet_rows_quarantine")
    spark.range(1).write.parquet(f"{folder}/wage_sheet_rows_quarantine")
    assert ingest.run_ingest_wage_archives(spark, sf_small).count() == first
    assert spark.table("raw.wage_sheet_rows_quarantine").columns == ["path", "reason", "length"]
