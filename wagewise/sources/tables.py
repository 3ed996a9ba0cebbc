"""Readers for the landed Parquet tables and for catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewise.schema import LANDED_FILES_TABLE, SKILL_TABLE, WAGE_TABLE


def table_path(data_dir: str, name: str) -> str:
    """Location of one landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed wage-sheet rows, every measure still text."""
    return read_table(spark, data_dir, WAGE_TABLE)


def read_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed skill-sheet rows."""
    return read_table(spark, data_dir, SKILL_TABLE)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed archives and workbooks as (path, modification_time, length, content)."""
    return read_table(spark, data_dir, LANDED_FILES_TABLE)
