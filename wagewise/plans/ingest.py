"""Ingest of landed archives and workbooks into the raw layer.

Each job decodes the landed files once into a catalog table, exports that
table as headed CSV from the written copy (not by decoding again), and
records the files that yielded no rows in a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.functions.text import normalize_header
from wagewise.operators.cleaning import EmptyInputError
from wagewise.schema import SKILL_SHEET_COLUMNS, WAGE_SHEET_COLUMNS
from wagewise.session import checkpointed, new_run_folder
from wagewise.sources.catalog import ensure_namespace, write_table
from wagewise.sources.csv_io import write_csv
from wagewise.sources.tables import read_landed_files
from wagewise.sources.workbooks import (
    decode_files,
    files_without_rows,
    header_cells,
    list_archive_members,
    quarantine_reasons,
    rows_of_files,
)

RAW_NAMESPACE = "raw"
# Wages land in archives, skills as bare workbooks.
WAGE_SUFFIX, SKILL_SUFFIX = ".zip", ".xlsx"


def by_suffix(landed: DataFrame, suffix: str) -> DataFrame:
    """The landed files whose path ends in ``suffix``, ignoring case."""
    return landed.where(F.lower("path").endswith(suffix))


def wage_archive_rows(landed: DataFrame) -> DataFrame:
    """Raw wage rows decoded from every landed '.zip' archive's first workbook."""
    return rows_of_files(decode_files(by_suffix(landed, WAGE_SUFFIX), WAGE_SHEET_COLUMNS))


def normalized_headers(landed: DataFrame) -> DataFrame:
    """Every header cell beside its normalised name; fails on empty or colliding names."""
    cells = header_cells(landed).withColumn("normalized", normalize_header(F.coalesce(F.col("header"), F.lit(""))))
    bad = cells.groupBy("path", "normalized").agg(F.count(F.lit(1)).alias("n")) \
        .where((F.col("normalized") == "") | (F.col("n") > 1))
    problem = bad.first()
    if problem is not None:
        raise ValueError(f"{problem.path}: header names normalise to an empty or repeated name "
                         f"{problem.normalized!r}")
    return cells.select("path", "position", "header", "normalized")


def _ingest(spark: SparkSession, data_dir: str, suffix: str, columns: list[str], table: str, require_rows: bool) -> DataFrame:
    """Decode each file once; its rows and the files without any go to tables, and the rows also to CSV."""
    ensure_namespace(spark, RAW_NAMESPACE)
    qualified = f"{RAW_NAMESPACE}.{table}"
    decoded = checkpointed(decode_files(by_suffix(read_landed_files(spark, data_dir), suffix), columns))
    rows = rows_of_files(decoded)
    if require_rows and rows.isEmpty():
        raise EmptyInputError(f"no rows for {qualified} were decoded from the landed files")
    write_table(rows, qualified, require_rows=False)
    write_csv(spark.table(qualified), new_run_folder(spark, f"exports/raw/{table}"))
    write_table(files_without_rows(decoded), f"{qualified}_quarantine", require_rows=False)
    return spark.table(qualified)


def run_list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every landed archive, marking the workbook the wage ingest reads."""
    return list_archive_members(read_landed_files(spark, data_dir))


def run_ingest_wage_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode landed wage archives into the raw wage-sheet table; returns its rows."""
    return _ingest(spark, data_dir, WAGE_SUFFIX, WAGE_SHEET_COLUMNS, "wage_sheet_rows", require_rows=True)


def run_ingest_skill_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode landed skill workbooks into the raw skill-sheet table; returns its rows."""
    return _ingest(spark, data_dir, SKILL_SUFFIX, SKILL_SHEET_COLUMNS, "skill_sheet_rows", require_rows=False)


def run_quarantine_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that yield no sheet rows, with the reason."""
    return quarantine_reasons(read_landed_files(spark, data_dir))


def run_normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed workbook header cell beside its normalised column name."""
    return normalized_headers(read_landed_files(spark, data_dir))
