"""Corpus preparation jobs over the landed tables, one function (spark, data_dir) each.

Each job applies one operator of this package to a whole table and returns one
row per document, page or conversation. Texts are returned as SHA-256 digests,
so that results stay small and can be compared between runs.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.llm import (
    byte_bpe,
    decontamination,
    hash_tree,
    html_extract,
    near_dedup,
    ngram_lm,
    quality_classifier,
    quality_rules,
    ranked_search,
    substring_dedup,
    suffix_dedup,
    word_bpe,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(F.coalesce(text.cast("binary"), F.lit(b"")), 256)


def _held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == 0


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and what they decode to."""
    ranks = byte_bpe.share_ranks(spark)
    encoded = byte_bpe.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", "n_tokens", _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          _digest(byte_bpe.decode_column(ranks, F.col("token_ids"))).alias("decoded_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words that occur more than once."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeated_passages(documents, keep_layout=False)
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, changed or not; clean documents have no row."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model that has not seen the labels of the held-out fifth."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~_held_out(5)).select("doc_id", "quality")
    model = quality_classifier.train(documents, labels)
    scored = documents.select("doc_id", _held_out(5).alias("held_out"), quality_classifier.score_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.KEEP_SCORE).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest id of each group is kept."""
    groups = near_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extract.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def earlier_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 100 bytes that occurred earlier."""
    kept = suffix_dedup.remove_earlier_strings(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under an n-gram model that has not seen the held-out tenth."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", _held_out(10).alias("held_out"))
    scored = ngram_lm.score_texts(documents.withColumn("train", ~F.col("held_out")), "train")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def word_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with word ends of every document, and the text they stand for."""
    vocabulary = word_bpe.share_vocabulary(spark)
    encoded = word_bpe.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", "n_tokens", _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          _digest(word_bpe.decode_column(vocabulary, F.col("token_ids"))).alias("decoded_sha256"))


def verified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof of every document against the corpus's root digest, and what it says where a fifth of the texts were put in lower case."""
    documents = _table(spark, data_dir, "documents")
    values = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    presented = F.when(_held_out(5), hash_tree.record_digest(*(values | {"text": changed}).values()))
    leaves = documents.select("doc_id", "source", hash_tree.record_digest(*values.values()).alias("leaf"), presented.alias("presented"))
    proven = hash_tree.prove_rows(leaves, F.col("leaf"), "doc_id", "source")
    folded = hash_tree.folded_root(F.coalesce("row.presented", "leaf"), F.col("path"))
    out = proven.select("row.doc_id", "leaf", "subroot", "root", hash_tree.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)
