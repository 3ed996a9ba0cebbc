"""Landing-folder streams and the helpers to run them to completion.

Files that land in a folder are read as a file stream: each micro-batch
takes whole new files, progress is kept in a checkpoint folder, and a
restarted query resumes after the last committed batch. Sinks are either
Spark's file sink (exactly-once through its own commit log) or
``foreachBatch`` writers that overwrite a per-batch partition, so a batch
replayed after a stop replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from wagewise.session import lasting_folder


def landing_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows from files landing under ``path`` (a folder or a glob pattern)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def landed_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files as (path, modification_time, length, content) from a folder of raw files."""
    reader = spark.readStream.format("binaryFile")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumnRenamed("modificationTime", "modification_time")


def run_until_caught_up(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination(timeout_seconds)
    error = query.exception()
    if error is not None:
        raise error


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start an available-now ``foreachBatch`` query with a checkpoint folder."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder of a job over landed files that is kept as long as these only grow in number.

    Streams and merges never look at a file twice. So once a file that the job
    knows has changed or gone, its results no longer follow from the files, and it starts
    anew in another folder. Each run notes the files that it finds, before it reads them.
    """
    base = lasting_folder(spark, purpose, source)
    found = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    schema = "path string, modificationTime timestamp, length long, run int"
    try:
        known = spark.read.schema(schema).parquet(f"{base}/files")
        run = known.agg(F.max("run")).first()[0] or 0
    except AnalysisException:
        known, run = spark.createDataFrame([], schema), 0
    known = known.where(F.col("run") == run).drop("run")
    if not known.join(found, known.columns, "left_anti").isEmpty():
        known, run = known.limit(0), run + 1
    fresh = found.join(known, known.columns, "left_anti")
    if not fresh.isEmpty():
        fresh.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{base}/files")
    return f"{base}/run-{run}"
