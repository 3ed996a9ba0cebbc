"""Stages of the corpus pipeline on small tables with odd ids and near copies."""

from __future__ import annotations

import pytest

import corpus_pipeline
from wagewise.llm import near_dedup

SCHEMA = "doc_id long, source string, lang string, text string, n_chars long"


def _row(doc_id: int | None, text: str) -> tuple:
    return doc_id, "site", "en", text, len(text)


def _words(name: str, count: int = 60) -> list[str]:
    return [f"{name}{k}" for k in range(count)]


def test_repeated_rows_and_rows_without_an_id_stay_once(spark, tmp_path):
    texts = {name: " ".join(_words(name)) for name in ("twice", "unnamed", "copied", "reused", "other", "alone")}
    rows = [_row(1, texts["twice"]), _row(1, texts["twice"]), _row(None, texts["unnamed"]), _row(None, texts["copied"]), _row(7, texts["copied"]),
            _row(8, texts["reused"]), _row(8, texts["other"]), _row(9, texts["alone"])]
    spark.createDataFrame([(1, "an item that no document holds")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "source", "lang", "text", "n_chars"], name
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        [(1, texts["twice"]), (0, texts["unnamed"]), (7, texts["copied"]), (8, texts["reused"]), (8, texts["other"]), (9, texts["alone"])])


def test_documents_that_share_four_fifths_are_near_duplicates(spark, tmp_path):
    # One changed word in 54 leaves 45 of 55 shingles in common (0.82), a changed beginning and end 43 of 57 (0.75).
    words = _words("w", 54)
    near, far = [*words[:20], "new", *words[21:]], ["first", "second", "third", "fourth", "fifth", "sixth", "seventh", *words[7:]]
    rows = [_row(1, " ".join(words)), _row(2, " ".join(near)), _row(3, " ".join(far))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_the_signature_distance_covers_the_percentage(percent):
    distance = near_dedup.max_distance(near_dedup.chunk_positions(percent))
    assert near_dedup.missed_share(percent, distance) <= 1e-5
