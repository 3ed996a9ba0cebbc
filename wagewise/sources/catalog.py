"""Catalog sinks: namespaces, whole-table replacement, layer loads and views."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wagewise.operators.cleaning import EmptyInputError
from wagewise.session import new_run_folder

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Table write modes: replace the table, add to it, or refuse when it exists.
WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

MANIFEST_SCHEMA = StructType([
    StructField("layer", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("rows", LongType(), False),
])


def _check_identifier(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def namespace_exists(spark: SparkSession, namespace: str) -> bool:
    return spark.catalog.databaseExists(_check_identifier(namespace))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace when missing.

    A new namespace gets its own folder under this run's output root, so that
    a fresh session never trips over table folders left by an earlier one.
    """
    if namespace_exists(spark, namespace):
        return
    where = location or new_run_folder(spark, f"catalog/{namespace}.db")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_check_identifier(namespace)} LOCATION '{where}'")


def write_table(df: DataFrame, qualified_name: str, mode: str = "replace",
                partition_by: list[str] | None = None, require_rows: bool = True) -> None:
    """Create and load a catalog table; 'replace' swaps the whole table, 'fail' refuses if it exists.

    A table is written to a new folder each time, so files that a stopped run left behind are never in the way.

    ``partition_by`` lays the table out in folders by those columns, so that
    filters on them prune whole folders when the table is read. Tables that may well be
    empty, such as quarantines, pass ``require_rows=False``.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}, not {mode!r}")
    if require_rows and df.isEmpty():
        raise EmptyInputError(f"table {qualified_name} would be empty; nothing to load")
    if partition_by:
        # Large partitions are split over tasks and small ones share a task, so files follow the data's size.
        df = df.hint("rebalance", *partition_by)
    # The large tables are written once and read often; zstd makes them smaller than the default codec does.
    writer = df.write.format("parquet").option("compression", "zstd").mode(WRITE_MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode != "append":
        writer = writer.option("path", new_run_folder(df.sparkSession, f"tables/{qualified_name}"))
    writer.saveAsTable(qualified_name)


def point_table(spark: SparkSession, qualified_name: str, folder: str) -> None:
    """Define or redefine a table as the Parquet files of a folder; files of the table's earlier folder stay."""
    namespace, _, table = qualified_name.partition(".")
    ensure_namespace(spark, namespace)
    spark.sql(f"DROP TABLE IF EXISTS {namespace}.{_check_identifier(table)}")
    spark.sql(f"CREATE TABLE {namespace}.{table} USING parquet LOCATION '{folder}'")


def layer_table_name(name: str) -> str:
    """Layer tables drop a trailing '_df' from frame names (only as a suffix)."""
    return name[: -len("_df")] if name.endswith("_df") else name


def layer_load(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str,
               mode: str = "replace") -> DataFrame:
    """Load a set of named frames into one namespace; returns a (layer, table_name, rows) manifest."""
    ensure_namespace(spark, namespace)
    manifest = []
    for name, df in tables.items():
        table = layer_table_name(name)
        qualified = f"{namespace}.{_check_identifier(table)}"
        write_table(df, qualified, mode)
        manifest.append((namespace, table, spark.table(qualified).count()))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def publish_view(spark: SparkSession, qualified_name: str, select_sql: str) -> None:
    """Define or replace a persistent view; its SQL must read catalog tables only."""
    namespace, _, view = qualified_name.partition(".")
    _check_identifier(namespace)
    _check_identifier(view)
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {select_sql}")
