"""From landed archives and workbooks to linked wages, in steps that a later run takes up where an earlier one stopped.

Every step writes a folder of its own and is then noted in the run's log. A
run is known by the files it reads, so the same files resume it and changed files begin
a new one. The catalog's tables are only pointed at the new folders once all of
them are complete; until then readers see the tables of the last whole run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wagewise.plans.ingest import SKILL_SUFFIX, WAGE_SUFFIX, by_suffix
from wagewise.plans.layers import curate_skill_frame, curate_wage_frame
from wagewise.plans.refresh import CURATED_SKILLS, CURATED_WAGES, RAW_SKILLS, RAW_WAGES, publish_views
from wagewise.schema import SKILL_SHEET_COLUMNS, WAGE_SHEET_COLUMNS
from wagewise.session import lasting_folder, new_run_folder
from wagewise.sources.catalog import point_table
from wagewise.sources.csv_io import write_csv
from wagewise.sources.tables import read_landed_files
from wagewise.sources.workbooks import decode_files, files_without_rows, rows_of_files

QUARANTINE = "raw.landed_quarantine"
_LOG = "step string, folder string"


class StepLog:
    """The finished steps of a run. Folders of steps that never finished are not looked at again."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def finished(self) -> dict[str, str]:
        """The folder of every finished step."""
        try:
            return {r.step: r.folder for r in self._spark.read.schema(_LOG).parquet(self._path).collect()}
        except AnalysisException:
            return {}

    def folder(self, step: str, write: Callable[[str], None]) -> str:
        """The folder of a step, written now unless an earlier run has."""
        known = self.finished()
        if step not in known:
            known[step] = new_run_folder(self._spark, f"landed/{step}")
            write(known[step])
            self._spark.createDataFrame([(step, known[step])], _LOG).coalesce(1).write.mode("append").parquet(self._path)
        return known[step]

    def table(self, step: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self._spark.read.parquet(self.folder(step, lambda folder: build().write.parquet(folder)))


def refresh_from_landed_files(spark: SparkSession, landed: DataFrame, log_path: str) -> DataFrame:
    """Build both layers and the views from landed files; returns each occupation's weighted wages per child code."""
    files = landed.agg(F.count("*"), F.sum(F.xxhash64("path", "modification_time", "length", F.crc32("content")).cast("decimal(38,0)"))).first()
    log = StepLog(spark, f"{log_path}/{files[0]}-{files[1] or 0}")
    wages = log.table("decoded_wages", lambda: decode_files(by_suffix(landed, WAGE_SUFFIX), WAGE_SHEET_COLUMNS))
    skills = log.table("decoded_skills", lambda: decode_files(by_suffix(landed, SKILL_SUFFIX), SKILL_SHEET_COLUMNS))
    others = landed.where(~F.lower("path").endswith(WAGE_SUFFIX) & ~F.lower("path").endswith(SKILL_SUFFIX))
    tables = {
        QUARANTINE: lambda: files_without_rows(wages).unionByName(files_without_rows(skills)).unionByName(files_without_rows(decode_files(others, []))),
        RAW_WAGES: lambda: rows_of_files(wages),
        RAW_SKILLS: lambda: rows_of_files(skills),
        CURATED_WAGES: lambda: curate_wage_frame(rows_of_files(wages)),
        CURATED_SKILLS: lambda: curate_skill_frame(rows_of_files(skills)),
    }
    for name, build in tables.items():
        written = log.table(name, build)
        if name != QUARANTINE:
            log.folder(f"{name}.csv", lambda folder, rows=written: write_csv(rows, folder))
    finished = log.finished()
    for name in tables:
        point_table(spark, name, finished[name])
    publish_views(spark)
    return spark.table("curated.weighted_avg_over_children")


def run_refresh_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over the landed files of a data folder; a stopped run is taken up again."""
    return refresh_from_landed_files(spark, read_landed_files(spark, data_dir), lasting_folder(spark, "landed/runs", data_dir))
