"""Streaming jobs over landing folders, each resumable from its checkpoint.

* :func:`stream_wage_landing` keeps the latest version of every wage key
  current; each micro-batch merges into a :class:`RevisionStore`, whose
  per-key maximum makes the result independent of file order, batching
  and late arrivals.
* :func:`stream_state_vs_weighted` keeps the per-(occupation, state) partial
  sums as streaming state and re-derives the state-versus-weighted
  comparison from them. The aggregate is bounded by occupations x states,
  so each batch emits it whole (complete mode).
* :func:`stream_skill_landing` appends curated skill rows through Spark's
  file sink, whose commit log makes every landed row appear exactly once.
* :func:`stream_landed_archives` decodes archives as they land and appends
  their sheet rows; quarantined archives are recorded per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagewise.plans.ingest import WAGE_SUFFIX, by_suffix
from wagewise.plans.layers import curate_skill_frame, curate_wage_frame, raw_layer
from wagewise.plans.revisions import RevisionStore
from wagewise.plans.views import finish_state_vs_weighted, sort_by_keys, state_partials
from wagewise.schema import WAGE_SHEET_COLUMNS
from wagewise.session import checkpointed
from wagewise.sources.tables import table_path
from wagewise.sources.workbooks import decode_files, files_without_rows, rows_of_files
from wagewise.streaming.landing import for_each_batch, landing_stream, run_folder, run_until_caught_up

_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output as partition ``batch=<id>``, replacing a replayed batch."""
    df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").options(**_DYNAMIC) \
        .partitionBy("batch").parquet(path)


def stream_wage_landing(spark: SparkSession, source: str, schema: StructType, store_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge landed wage files into a latest-version store as they arrive; returns the current table."""
    store = RevisionStore(spark, store_path)
    stream = landing_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id=batch_id)

    run_until_caught_up(for_each_batch(stream, merge, checkpoint))
    return store.current()


def stream_state_vs_weighted(spark: SparkSession, source: str, schema: StructType, output_path: str,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-state partial sums as wage files land; returns the comparison over all of them."""
    stream = landing_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    partials = state_partials(curate_wage_frame(raw_layer(stream)), label_in_aggregate=True)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, output_path, batch_id)

    run_until_caught_up(for_each_batch(partials, publish, checkpoint, output_mode="complete"))
    written = spark.read.parquet(output_path)
    last = written.agg(F.max("batch")).first()[0]
    return finish_state_vs_weighted(written.where(F.col("batch") == last).drop("batch"))


def stream_skill_landing(spark: SparkSession, source: str, schema: StructType, sink_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append curated skill rows to a Parquet table as skill files land; returns the table."""
    stream = landing_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    query = (curate_skill_frame(raw_layer(stream)).writeStream.format("parquet")
             .option("path", sink_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(sink_path)


def stream_landed_archives(spark: SparkSession, stream: DataFrame, output_path: str,
                           checkpoint: str) -> DataFrame:
    """Decode wage archives from a stream of landed files; returns all decoded sheet rows.

    ``stream`` yields (path, modification_time, length, content) rows, for
    example from :func:`wagewise.streaming.landing.landed_file_stream`.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        decoded = checkpointed(decode_files(by_suffix(batch, WAGE_SUFFIX), WAGE_SHEET_COLUMNS))
        _write_batch(rows_of_files(decoded), f"{output_path}/rows", batch_id)
        _write_batch(files_without_rows(decoded), f"{output_path}/quarantine", batch_id)

    run_until_caught_up(for_each_batch(stream, ingest, checkpoint))
    columns = ", ".join(["path string", "sheet_row int", *[f"{c} string" for c in WAGE_SHEET_COLUMNS]])
    return spark.read.schema(columns).parquet(f"{output_path}/rows").drop("batch")


def landing_pattern(data_dir: str, name: str) -> str:
    """Glob matching a table's landed files in a data folder (a file source needs a folder or a glob)."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def _run(spark: SparkSession, data_dir: str, table: str, job: str) -> tuple[str, StructType, str]:
    """Where a table's files land, their schema, and the folder of the job's results and progress."""
    source = landing_pattern(data_dir, table)
    return source, spark.read.parquet(table_path(data_dir, table)).schema, run_folder(spark, f"streams/{job}", source)


def run_stream_wage_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed wage rows of a data folder into the data folder's latest-version store; a later call reads only new files."""
    source, schema, folder = _run(spark, data_dir, "wage_estimates", "wage_landing")
    return stream_wage_landing(spark, source, schema, f"{folder}/store", f"{folder}/progress")


def run_stream_state_vs_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed wage rows of a data folder through the state comparison."""
    source, schema, folder = _run(spark, data_dir, "wage_estimates", "state_vs_weighted")
    return sort_by_keys(stream_state_vs_weighted(spark, source, schema, f"{folder}/partials", f"{folder}/progress"), ["occ_code", "prim_state"])


def run_stream_skill_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed skill rows of a data folder into its curated skill table; a later call reads only new files."""
    source, schema, folder = _run(spark, data_dir, "skill_ratings", "skill_landing")
    return stream_skill_landing(spark, source, schema, f"{folder}/skills", f"{folder}/progress")


def run_stream_landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files of a data folder through the archive decoder."""
    source, schema, folder = _run(spark, data_dir, "landed_files", "landed_archives")
    return stream_landed_archives(spark, landing_stream(spark, source, schema), f"{folder}/archives", f"{folder}/progress")
