"""Streaming jobs: files land in several steps and the query restarts from its checkpoint."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.oracle import assert_frames_close
from wagewise.plans import revisions
from wagewise.plans.ingest import wage_archive_rows
from wagewise.plans.layers import curate_skill_frame, curated_wages, raw_layer
from wagewise.streaming import jobs
from wagewise.streaming.landing import landing_stream


def _rows(df, digits=6):
    return Counter(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def _same(a, b):
    """Equal as multisets of rows (NaN equal to NaN, as Spark compares them)."""
    cols = a.columns
    b = b.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(df, folder, names, column="source_file", groups=4, prefix="part"):
    """Land the rows of the named source files as a few Parquet files, one per group of names."""
    size = max(1, -(-len(names) // groups))
    for i in range(0, len(names), size):
        chunk = names[i:i + size]
        df.where(F.col(column).isin(chunk)).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{prefix}-{i:04d}")


def _files(df, column="source_file"):
    return sorted(r[0] for r in df.select(column).distinct().collect())


def test_wage_landing_late_files_and_restart(spark, sf_small, tmp_path):
    landed = spark.read.parquet(f"{sf_small}/wage_estimates.parquet")
    names = _files(landed)
    late_first = names[len(names) // 2:] + names[: len(names) // 2]
    landing, store, cp = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "cp")
    half = len(late_first) // 2
    _land(landed, landing, late_first[:half])
    jobs.stream_wage_landing(spark, f"{landing}/*", landed.schema, store, cp, max_files_per_trigger=1)
    _land(landed, landing, late_first[half:], groups=3, prefix="late")
    result = jobs.stream_wage_landing(spark, f"{landing}/*", landed.schema, store, cp, max_files_per_trigger=2)
    expected = revisions.latest_versions(revisions.clean_wage_rows(landed))
    assert_frames_close(result, expected)


def test_skill_landing_exactly_once(spark, sf_small, tmp_path):
    skills = spark.read.parquet(f"{sf_small}/skill_ratings.parquet")
    landing, sink, cp = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "cp")
    names = _files(skills)
    _land(skills, landing, names[:1])
    jobs.stream_skill_landing(spark, f"{landing}/*", skills.schema, sink, cp)
    jobs.stream_skill_landing(spark, f"{landing}/*", skills.schema, sink, cp)
    _land(skills, landing, names[1:], prefix="rest")
    result = jobs.stream_skill_landing(spark, f"{landing}/*", skills.schema, sink, cp)
    _same(result, curate_skill_frame(raw_layer(skills)))


def test_archive_stream_decodes_each_file_once(spark, sf_mid, tmp_path):
    landed = spark.read.parquet(f"{sf_mid}/landed_files.parquet")
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    paths = _files(landed, "path")
    _land(landed, landing, paths[:2], column="path", groups=2)
    stream = landing_stream(spark, f"{landing}/*", landed.schema, max_files_per_trigger=1)
    jobs.stream_landed_archives(spark, stream, out, cp)
    _land(landed, landing, paths[2:], column="path", prefix="rest")
    stream = landing_stream(spark, f"{landing}/*", landed.schema, max_files_per_trigger=1)
    result = jobs.stream_landed_archives(spark, stream, out, cp)
    expected = wage_archive_rows(landed.where(F.lower("path").endswith(".zip")))
    assert_frames_close(result, expected)


def test_registered_streams_resume_where_they_stopped(spark, sf_small):
    for job in (jobs.run_stream_wage_landing, jobs.run_stream_skill_landing, jobs.run_stream_landed_archives, jobs.run_stream_state_vs_weighted):
        first = job(spark, sf_small).count()
        folders = spark.sparkContext.getCheckpointDir()
        assert first > 0 and folders
        assert job(spark, sf_small).count() == first
