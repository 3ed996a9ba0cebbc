"""Wage revisions: audit keys landed more than once and keep each key's latest version.

A wage key is (area, naics, own_code, occ_code) after cleaning. The latest
version of a key is its row with the greatest (loaded_at, source_file,
sheet_row); rows equal in those are copies. Picking it is one ``max`` over a
struct per key, so late files, repeated files and any arrival order give the
same table.

:class:`RevisionStore` keeps that table incrementally in a folder without a
table format: every merge appends the batch's per-key winners to a log
(one partition per batch) and records the batch's files; the current table is
the per-key maximum over the committed part of the log. Because taking a
maximum is idempotent, re-merging a batch after a stop changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wagewise.functions.numbers import parse_number
from wagewise.functions.text import clean_text
from wagewise.operators.checks import row_digest
from wagewise.schema import CURATED_WAGE_COLUMNS, WAGE_KEY, WAGE_MEASURES
from wagewise.session import checkpointed
from wagewise.sources.tables import read_wages, table_path
from wagewise.streaming.landing import run_folder

log = logging.getLogger(__name__)

# Output columns of the latest-version table.
LATEST_COLUMNS = [*WAGE_KEY, *[c for c in CURATED_WAGE_COLUMNS if c not in WAGE_KEY], "source_file", "loaded_at"]
TOP_CODE = "#"


def clean_wage_rows(landed: DataFrame, top_coded: Sequence[str] = ()) -> DataFrame:
    """Landed wage rows cleaned as the curated layer cleans them, keeping key and landing columns.

    Text is lower-cased and trimmed with blanks NULL; measures are parsed. In the ``top_coded``
    measures, the mark '#' for wages above the published range becomes NaN, which sorts above every number.
    """
    measures = set(WAGE_MEASURES)
    cleaned = []
    for c in dict.fromkeys([*WAGE_KEY, *CURATED_WAGE_COLUMNS]):
        expr = parse_number(F.lower(F.col(c))) if c in measures else clean_text(F.lower(F.col(c)))
        if c in top_coded:
            expr = F.coalesce(expr, F.when(clean_text(F.col(c)) == TOP_CODE, F.lit(float("nan"))))
        cleaned.append(expr.alias(c))
    return landed.select(*cleaned, "source_file", "sheet_row", "loaded_at")


def latest_versions(cleaned: DataFrame, keep_sheet_row: bool = False) -> DataFrame:
    """One row per key: the latest landed version; rows without an occupation code are left out.

    ``keep_sheet_row`` also returns the winner's sheet row, so that results can be merged again.
    Measures and texts that ``cleaned`` lacks are left out, so callers can select the few they need.
    """
    payload = [c for c in LATEST_COLUMNS if c in cleaned.columns and c not in WAGE_KEY and c not in ("source_file", "loaded_at")]
    rows = cleaned.where(F.col("occ_code").isNotNull())
    best = F.max(F.struct("loaded_at", "source_file", "sheet_row", *payload)).alias("best")
    # A file has most keys once, so combining rows before they move would sort each file's rows and save nothing.
    per_key = rows.repartition(*WAGE_KEY).groupBy(*WAGE_KEY).agg(best)
    return per_key.select(*WAGE_KEY, *[F.col(f"best.{c}").alias(c) for c in payload],
                          F.col("best.source_file").alias("source_file"),
                          F.col("best.loaded_at").alias("loaded_at"),
                          *([F.col("best.sheet_row").alias("sheet_row")] if keep_sheet_row else []))


def current_wages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The latest version of every wage key of a data folder, with only the named measures and texts."""
    return latest_versions(clean_wage_rows(read_wages(spark, data_dir)).select(*WAGE_KEY, *columns, "source_file", "sheet_row", "loaded_at"))


def revision_audit(cleaned: DataFrame) -> DataFrame:
    """Keys landed in two or more files: file count, first and last landing, distinct contents."""
    rows = cleaned.where(F.col("occ_code").isNotNull()).withColumn("_contents", row_digest(CURATED_WAGE_COLUMNS))
    per_key = rows.groupBy(*WAGE_KEY).agg(
        F.count_distinct("source_file").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("_contents").alias("contents"),
    )
    return per_key.where(F.col("files") >= 2)


def revision_wage_changes(cleaned: DataFrame) -> DataFrame:
    """For keys landed in two or more files: mean wages at the first and the latest landing.

    First and latest follow the latest-version order (loaded_at, source_file,
    sheet_row); both are taken in one aggregation per key, with map-side
    combining, so a key repeated across many files costs one partial row per
    map task. Changes are latest minus first; a NULL side gives NULL.
    """
    rows = cleaned.where(F.col("occ_code").isNotNull())
    order = F.struct("loaded_at", "source_file", "sheet_row")
    wages = F.struct("loaded_at", "a_mean", "h_mean")
    per_key = rows.groupBy(*WAGE_KEY).agg(
        F.count_distinct("source_file").alias("files"),
        F.min_by(wages, order).alias("first"),
        F.max_by(wages, order).alias("last"),
    )
    return per_key.where(F.col("files") >= 2).select(
        *WAGE_KEY, F.col("files").cast("long").alias("files"),
        F.col("first.loaded_at").alias("first_loaded_at"), F.col("last.loaded_at").alias("latest_loaded_at"),
        F.col("first.a_mean").alias("first_a_mean"), F.col("last.a_mean").alias("latest_a_mean"),
        (F.col("last.a_mean") - F.col("first.a_mean")).alias("a_mean_change"),
        F.col("first.h_mean").alias("first_h_mean"), F.col("last.h_mean").alias("latest_h_mean"),
        (F.col("last.h_mean") - F.col("first.h_mean")).alias("h_mean_change"),
    )


class RevisionStore:
    """The latest version of every wage key, kept in a folder by appending batches.

    Layout under ``path``: ``log/batch=N`` per-batch winners, ``files/batch=N``
    the source files merged by batch N (written last, so it marks the batch
    as committed) and ``quarantine/batch=N`` rows without an occupation code.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, part: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{part}")
        except AnalysisException:
            return None

    def merged_files(self) -> DataFrame | None:
        """(batch, source_file) of every committed merge."""
        return self._read("files")

    def next_batch_id(self) -> int:
        files = self.merged_files()
        if files is None:
            return 0
        last = files.agg(F.max("batch")).first()[0]
        return 0 if last is None else int(last) + 1

    def merge(self, landed: DataFrame, batch_id: int | None = None) -> int:
        """Merge landed wage rows, in any batches; returns the batch id used.

        Only versions later than the store's own are added, so rows merged
        twice add nothing, and a merge without later versions or new files leaves no
        batch. Re-running a batch id after a stop overwrites that batch.
        """
        batch = self.next_batch_id() if batch_id is None else batch_id
        cleaned = clean_wage_rows(landed)
        writer_opts = {"partitionOverwriteMode": "dynamic"}
        winners = latest_versions(cleaned, keep_sheet_row=True)
        files = landed.select("source_file").distinct()
        known = self.merged_files()
        if known is not None:
            files = files.join(known.select("source_file"), "source_file", "left_anti")
            winners = checkpointed(self._later(winners))
            if winners.isEmpty() and files.isEmpty():
                return batch
            # A batch counts once it has a file noted, which may be one that was noted before.
            files = landed.select("source_file").distinct()
        winners = winners.withColumn("batch", F.lit(batch))
        winners.write.mode("overwrite").options(**writer_opts).partitionBy("batch").parquet(f"{self.path}/log")
        quarantined = cleaned.where(F.col("occ_code").isNull()).withColumn("batch", F.lit(batch))
        quarantined.write.mode("overwrite").options(**writer_opts).partitionBy("batch") \
            .parquet(f"{self.path}/quarantine")
        files.withColumn("batch", F.lit(batch)).write.mode("overwrite").options(**writer_opts).partitionBy("batch").parquet(f"{self.path}/files")
        return batch

    def _later(self, winners: DataFrame) -> DataFrame:
        """The versions that come after the store's version of their key."""
        order = F.struct("loaded_at", "source_file", "sheet_row")
        stored = self._versions().groupBy(*WAGE_KEY).agg(F.max(order).alias("stored")).select(F.struct(*WAGE_KEY).alias("stored_key"), "stored")
        joined = winners.join(stored, F.struct(*WAGE_KEY).eqNullSafe(F.col("stored_key")), "left")
        return joined.where(F.col("stored").isNull() | (order > F.col("stored"))).select(*winners.columns)

    def current(self) -> DataFrame:
        """The latest-version table: the per-key maximum over the committed batches."""
        versions = self._versions()
        # A batch has one version of each key, so a single one needs no comparing.
        return versions.select(*LATEST_COLUMNS) if self.merged_files().select("batch").distinct().count() == 1 else latest_versions(versions)

    def _versions(self) -> DataFrame:
        logged, files = self._read("log"), self.merged_files()
        if logged is None or files is None:
            raise ValueError(f"nothing has been merged into {self.path}")
        return logged.join(files.select("batch").distinct(), on="batch", how="left_semi").select(*LATEST_COLUMNS, "sheet_row")

    def quarantined(self) -> DataFrame | None:
        """Rows set aside because their cleaned occupation code is NULL."""
        return self._read("quarantine")


def run_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage keys landed more than once, with their landing span and distinct contents."""
    return revision_audit(clean_wage_rows(read_wages(spark, data_dir)))


def run_revision_wage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wages at the first and the latest landing of every revised wage key."""
    return revision_wage_changes(clean_wage_rows(read_wages(spark, data_dir)))


def run_upsert_wage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed wage files into the data folder's revision store and return its latest-version table."""
    store = RevisionStore(spark, run_folder(spark, "revisions", table_path(data_dir, "wage_estimates")))
    store.merge(read_wages(spark, data_dir))
    return store.current()


def _cleaned_sql() -> str:
    from wagewise.plans.sql_common import clean_text_sql, parse_number_sql
    cols = []
    for c in dict.fromkeys([*WAGE_KEY, *CURATED_WAGE_COLUMNS]):
        expr = parse_number_sql(f"lower({c})") if c in WAGE_MEASURES else clean_text_sql(f"lower({c})")
        cols.append(f"{expr} AS {c}")
    return "SELECT " + ", ".join(cols) + ", source_file, sheet_row, loaded_at FROM wage_estimates"


def _latest_sql() -> str:
    out = ", ".join(LATEST_COLUMNS)
    return f"""
WITH cleaned AS ({_cleaned_sql()}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area, naics, own_code, occ_code
                                         ORDER BY loaded_at DESC, source_file DESC, sheet_row DESC) AS rn
           FROM cleaned WHERE occ_code IS NOT NULL)
SELECT {out} FROM ranked WHERE rn = 1"""


def _audit_sql() -> str:
    latest = _latest_sql()
    cleaned_cte = latest.split("ranked AS")[0]
    curated = ", ".join(CURATED_WAGE_COLUMNS)
    return f"""{cleaned_cte}
d AS (SELECT DISTINCT area, naics, own_code, {curated} FROM cleaned WHERE occ_code IS NOT NULL),
c AS (SELECT area, naics, own_code, occ_code, count(*) AS contents FROM d GROUP BY ALL)
SELECT k.area, k.naics, k.own_code, k.occ_code, count(DISTINCT k.source_file) AS files,
       min(k.loaded_at) AS first_loaded_at, max(k.loaded_at) AS last_loaded_at, any_value(c.contents) AS contents
FROM cleaned k JOIN c ON k.area IS NOT DISTINCT FROM c.area AND k.naics IS NOT DISTINCT FROM c.naics
  AND k.own_code IS NOT DISTINCT FROM c.own_code AND k.occ_code = c.occ_code
WHERE k.occ_code IS NOT NULL
GROUP BY k.area, k.naics, k.own_code, k.occ_code
HAVING count(DISTINCT k.source_file) >= 2"""


def _changes_sql() -> str:
    cleaned_cte = _latest_sql().split("ranked AS")[0]
    key = "area, naics, own_code, occ_code"
    return f"""{cleaned_cte}
ordered AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY loaded_at, source_file, sheet_row) AS up,
                      row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC, source_file DESC,
                                         sheet_row DESC) AS down,
                      count(DISTINCT source_file) OVER (PARTITION BY {key}) AS files
            FROM cleaned WHERE occ_code IS NOT NULL)
SELECT f.area, f.naics, f.own_code, f.occ_code, f.files, f.loaded_at AS first_loaded_at,
       l.loaded_at AS latest_loaded_at, f.a_mean AS first_a_mean, l.a_mean AS latest_a_mean,
       l.a_mean - f.a_mean AS a_mean_change, f.h_mean AS first_h_mean, l.h_mean AS latest_h_mean,
       l.h_mean - f.h_mean AS h_mean_change
FROM ordered f JOIN ordered l
  ON f.area IS NOT DISTINCT FROM l.area AND f.naics IS NOT DISTINCT FROM l.naics
 AND f.own_code IS NOT DISTINCT FROM l.own_code AND f.occ_code = l.occ_code
WHERE f.up = 1 AND l.down = 1 AND f.files >= 2"""


# Reference SQL (DuckDB): cleaned landed rows, the latest version per key, the revision audit and the wage changes.
CLEANED_WAGE_ROWS_SQL = _cleaned_sql()
UPSERT_WAGE_REVISIONS_SQL = _latest_sql()
REVISION_AUDIT_SQL = _audit_sql()
REVISION_WAGE_CHANGES_SQL = _changes_sql()
