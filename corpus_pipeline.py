"""Raw documents to training tokens, in stages that each work on what the one before kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.llm import byte_bpe, decontamination, near_dedup, quality_classifier, substring_dedup
from wagewise.session import checkpoint_root, checkpointed

# Documents that share so many of their shingles, in percent, are near-duplicates.
SIMILAR_PERCENT = 80
ROW_KEY = "_row_key"


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    model = quality_classifier.train(docs.select("doc_id", "text"), labels)
    return docs.where(quality_classifier.score_column(model, F.col("text")) >= quality_classifier.KEEP_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    # Ids can be missing or stand in several rows, so every row is grouped under a key of its own.
    keyed = checkpointed(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))
    groups = near_dedup.near_duplicate_groups(keyed, ROW_KEY, percent=SIMILAR_PERCENT).withColumnRenamed("id", ROW_KEY)
    ranked = groups.join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY)
    first = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)).alias("first"))
    return keyed.join(first.select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that other documents share; texts left without words go."""
    kept = substring_dedup.remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = kept.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.leak_column(benchmark, F.col("text"))) == 0)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, ready for training."""
    return byte_bpe.encode_documents(docs, byte_bpe.share_ranks(spark)).select("doc_id", "source", "lang", "token_ids", "n_tokens")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the landed documents; each stage's result stays in the run's own folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
