"""Catalog layers: raw and curated tables, the published views, and the end-to-end refresh.

Tables live in two namespaces, ``raw`` and ``curated``; every write replaces
its table whole, so running a step again -- or again after a stop at any
point -- leaves the same tables and never duplicates rows. Each layer table
is also exported as a folder of headed, gzip-compressed CSV files. The four analysis views are
persistent views over the catalog tables (never over session-only views);
their SQL is in :mod:`wagewise.plans.published`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wagewise.plans.layers import curate_skill_frame, curate_wage_frame, raw_layer
from wagewise.plans.published import CURATED, view_queries
from wagewise.session import new_run_folder
from wagewise.sources.catalog import MANIFEST_SCHEMA, ensure_namespace, publish_view, write_table
from wagewise.sources.csv_io import write_csv
from wagewise.sources.tables import read_skills, read_wages

RAW = "raw"
RAW_WAGES = f"{RAW}.wage_estimates"
RAW_SKILLS = f"{RAW}.skill_ratings"
CURATED_WAGES = f"{CURATED}.wages"
CURATED_SKILLS = f"{CURATED}.skills"


VIEWS = view_queries(CURATED_WAGES, RAW_SKILLS)

VIEW_MANIFEST_SCHEMA = StructType([
    StructField("view_name", StringType(), False),
    StructField("rows", LongType(), False),
])


def _write_layer_table(spark: SparkSession, df: DataFrame, qualified: str,
                       partition_by: list[str] | None = None) -> DataFrame:
    """Replace one layer table whole and export it as compressed CSV; returns the written table."""
    namespace, _, table = qualified.partition(".")
    ensure_namespace(spark, namespace)
    write_table(df, qualified, "replace", partition_by)
    written = spark.table(qualified).select(*df.columns)
    write_csv(written, new_run_folder(spark, f"exports/{namespace}/{table}"), compressed=True)
    return written


def build_raw_wage_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_layer_table(spark, raw_layer(read_wages(spark, data_dir)), RAW_WAGES)


def build_raw_skill_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_layer_table(spark, raw_layer(read_skills(spark, data_dir)), RAW_SKILLS)


def curate_wages_table(spark: SparkSession) -> DataFrame:
    """Curated wage table from the raw wage table in the catalog."""
    return _write_layer_table(spark, curate_wage_frame(spark.table(RAW_WAGES)), CURATED_WAGES,
                              partition_by=["prim_state"])


def curate_skills_table(spark: SparkSession) -> DataFrame:
    """Curated skill table from the raw skill table in the catalog."""
    return _write_layer_table(spark, curate_skill_frame(spark.table(RAW_SKILLS)), CURATED_SKILLS)


def publish_views(spark: SparkSession) -> DataFrame:
    """Create or replace the four views over the catalog tables; returns (view_name, rows)."""
    ensure_namespace(spark, CURATED)
    counts = []
    for name, sql in VIEWS.items():
        publish_view(spark, f"{CURATED}.{name}", sql)
        counts.append((name, spark.table(f"{CURATED}.{name}").count()))
    return spark.createDataFrame(counts, VIEW_MANIFEST_SCHEMA)


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, curate and publish end to end; returns the (layer, table_name, rows) manifest."""
    manifest = []
    for layer, name, step in (
        (RAW, "wage_estimates", lambda: build_raw_wage_layer(spark, data_dir)),
        (RAW, "skill_ratings", lambda: build_raw_skill_layer(spark, data_dir)),
        (CURATED, "wages", lambda: curate_wages_table(spark)),
        (CURATED, "skills", lambda: curate_skills_table(spark)),
    ):
        manifest.append((layer, name, step().count()))
    for row in publish_views(spark).collect():
        manifest.append((CURATED, row.view_name, row.rows))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def run_build_raw_wage_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw wage table (lower-cased landed rows) and its CSV; returns the table's rows."""
    return build_raw_wage_layer(spark, data_dir)


def run_build_raw_skill_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw skill table (lower-cased landed rows) and its CSV; returns the table's rows."""
    return build_raw_skill_layer(spark, data_dir)


def run_curate_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw wage table, then the curated wage table and its CSV; returns the curated rows."""
    build_raw_wage_layer(spark, data_dir)
    return curate_wages_table(spark)


def run_curate_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw skill table, then the curated skill table and its CSV; returns the curated rows."""
    build_raw_skill_layer(spark, data_dir)
    return curate_skills_table(spark)


def run_publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables the views read, then publish the four views; returns their row counts."""
    build_raw_wage_layer(spark, data_dir)
    build_raw_skill_layer(spark, data_dir)
    curate_wages_table(spark)
    return publish_views(spark)


def run_refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end refresh over a data folder; returns its manifest."""
    return refresh_all_layers(spark, data_dir)
