"""Session settings and the shared folders that jobs write to.

Jobs never pick a machine-local folder. Lineage cuts and streaming
checkpoints go under the cluster's ``spark.checkpoint.dir``; tables, CSV
exports and stores go under ``spark.wagewise.output.dir`` when set, else under the
SQL warehouse. Each run writes into a fresh sub-folder of those roots.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.wagewise.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "wagewise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def run_id() -> str:
    """A sortable, unique name for one run's folders."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables, exports and stores written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "wagewise")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the output root where none is set."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir() or _join(output_root(spark), "checkpoints")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed and written once to the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written as Parquet to the shared checkpoint folder.

    For large tables: they take a fraction of a checkpoint's space there, and later reads take only the columns they need.
    """
    folder = _join(checkpoint_root(df.sparkSession), f"stored-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the output root for one run of one job."""
    return _join(output_root(spark), purpose, run_id())


def lasting_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder of one job over one source, the same on every call, so that the job resumes where it stopped.

    It is under the output root: what lasts must outlive the checkpoint folder, which clusters may clean.
    """
    return _join(output_root(spark), purpose, hashlib.sha256(source.encode()).hexdigest()[:16])
