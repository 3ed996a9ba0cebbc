"""Ranked reports over the skill-linked rows and the state comparison.

The skill-linked rows are :func:`wagewise.plans.views.skills_with_parent_wages`
(state 'md', importance scale, repeats kept). Reports aggregate them by a key
and rank the result; only the ranked report rows are small enough to order on
one partition, and every report exposes its order as a ``rank`` column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wagewise.functions.codes import major_group, parent_code
from wagewise.functions.numbers import money_text, parse_number
from wagewise.operators.aggregates import exact_mean, mean_by_key, ordered_concat
from wagewise.operators.cleaning import EmptyInputError, require_rows, resolve_column
from wagewise.operators.ranking import measure_order, rank_small, top_k
from wagewise.plans.layers import curated_wages, raw_skills
from wagewise.plans.sql_common import with_layers
from wagewise.plans.views import (
    skill_link_rows,
    state_vs_weighted,
)
from wagewise.sources.csv_io import count_csv_rows, write_csv
from wagewise.session import new_run_folder

# Candidate names of the wage and code columns of a linked view, in preference order.
WAGE_COLUMN_CANDIDATES = ("a_mean", "oews_a_mean")
CODE_COLUMN_CANDIDATES = ("soc_code", "onet_soc_code")


def _wage_column(linked: DataFrame) -> str:
    return resolve_column(linked, WAGE_COLUMN_CANDIDATES)


def _code_column(linked: DataFrame) -> str:
    return resolve_column(linked, CODE_COLUMN_CANDIDATES)


def _wage_values(linked: DataFrame, wage: str):
    """The wage as a number: parsed when the view hands it over as text."""
    col = F.col(wage)
    return parse_number(col) if dict(linked.dtypes)[wage] == "string" else col.cast("double")


def avg_wage_by_major_group(linked: DataFrame) -> DataFrame:
    """Mean annual wage per two-digit major group, ranked from highest (NULLs last).

    Every skill-linked row counts, so occupations weigh by their number of
    child codes and skill rows, not by employment.
    """
    require_rows(linked, "the skill-linked view")
    wage = _wage_column(linked)
    code = _code_column(linked)
    keyed = linked.select(major_group(F.col(code)).alias("soc_major_group"),
                          _wage_values(linked, wage).alias("wage"))
    means = mean_by_key(keyed, "soc_major_group", "wage", "avg_annual_mean_wage") \
        .withColumnRenamed("_key", "soc_major_group")
    return rank_small(means, measure_order("avg_annual_mean_wage", ["soc_major_group"]))


def top_codes_by_wage(linked: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` child codes with the highest mean annual wage, ties by code."""
    code = _code_column(linked)
    wage = _wage_column(linked)
    means = (linked.groupBy(F.col(code).alias(code))
             .agg(exact_mean(_wage_values(linked, wage)).alias("avg_annual_mean_wage")))
    return top_k(means, k, measure_order("avg_annual_mean_wage", [code]))


def wage_headlines(by_group: DataFrame, top_codes: DataFrame, n_codes: int = 5) -> DataFrame:
    """One row: best group and code with money-text wages, and the best ``n_codes`` codes.

    Both inputs are ranked reports; the row is one global aggregate over
    their union, so no cross product is formed. Fails when either is empty.
    """
    if by_group.isEmpty() or top_codes.isEmpty():
        raise EmptyInputError("wage headlines need both ranked reports to have rows")
    code = top_codes.columns[0]
    tagged = by_group.select(F.lit("group").alias("kind"), F.col("soc_major_group").alias("code"),
                             "avg_annual_mean_wage", "rank") \
        .unionByName(top_codes.select(F.lit("code").alias("kind"), F.col(code).alias("code"),
                                      "avg_annual_mean_wage", "rank"))
    first_group = (F.col("kind") == "group") & (F.col("rank") == 1)
    first_code = (F.col("kind") == "code") & (F.col("rank") == 1)
    return tagged.agg(
        F.max(F.when(first_group, F.col("code"))).alias("top_group"),
        money_text(F.max(F.when(first_group, F.col("avg_annual_mean_wage")))).alias("top_group_wage"),
        F.max(F.when(first_code, F.col("code"))).alias("top_code"),
        money_text(F.max(F.when(first_code, F.col("avg_annual_mean_wage")))).alias("top_code_wage"),
        ordered_concat(F.col("rank"), F.when((F.col("kind") == "code") & (F.col("rank") <= n_codes),
                                             F.col("code"))).alias("top_codes"),
    )


def top_skills_by_parent_wage(linked: DataFrame, k: int = 10) -> DataFrame:
    """Skills ranked by the mean parent wage of the rows that carry them."""
    per_skill = linked.groupBy("skill_id").agg(
        F.count(F.lit(1)).alias("skill_rows"),
        exact_mean(_wage_values(linked, _wage_column(linked))).alias("avg_annual_mean_wage"),
    )
    return top_k(per_skill, k, measure_order("avg_annual_mean_wage", ["skill_id"]))


def state_ratio_ranking(comparison: DataFrame) -> DataFrame:
    """States ranked by the mean (rounded) annual wage ratio of their occupations."""
    per_state = comparison.groupBy("prim_state").agg(
        F.count(F.lit(1)).alias("occupations"),
        F.count("ratio_annual_mean_wage").alias("rated"),
        exact_mean(F.col("ratio_annual_mean_wage")).alias("avg_ratio"),
    )
    return rank_small(per_state, measure_order("avg_ratio", ["prim_state"]))


def skill_importance_by_major_group(skills: DataFrame, scale: str = "im") -> DataFrame:
    """Mean rating of each skill within each two-digit major group, for one scale."""
    keyed = skills.where(F.col("scale_id") == F.lit(scale)) \
        .select(major_group(F.col("onet_soc_code")).alias("soc_major_group"), "element_id", "data_value") \
        .where(F.col("soc_major_group").isNotNull())
    return keyed.groupBy("soc_major_group", "element_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("data_value").alias("avg_importance"))


def parent_child_coverage(curated: DataFrame, skills: DataFrame) -> DataFrame:
    """How parent wage codes and child skill codes link, one row per code.

    Two aggregates (wage rows per code; child codes and skill rows per parent)
    meet in a full outer join on the code.
    """
    wage_side = curated.where(F.col("occ_code").isNotNull()).groupBy(F.col("occ_code").alias("code")) \
        .agg(F.count(F.lit(1)).alias("wage_rows"))
    skill_side = skills.select(parent_code(F.col("onet_soc_code")).alias("code"), "onet_soc_code") \
        .groupBy("code").agg(F.count_distinct("onet_soc_code").alias("child_codes"),
                             F.count(F.lit(1)).alias("skill_rows"))
    both = wage_side.join(skill_side, on="code", how="full_outer")
    wage_rows = F.coalesce(F.col("wage_rows"), F.lit(0)).cast("long")
    child_codes = F.coalesce(F.col("child_codes"), F.lit(0)).cast("long")
    skill_rows = F.coalesce(F.col("skill_rows"), F.lit(0)).cast("long")
    status = (F.when((wage_rows > 0) & (child_codes > 0), "matched")
              .when(wage_rows > 0, "wages_only").otherwise("skills_only"))
    return both.select("code", wage_rows.alias("wage_rows"), child_codes.alias("child_codes"),
                       skill_rows.alias("skill_rows"), status.alias("status"))


# --------------------------------------------------------------------------------------
# Report export
# --------------------------------------------------------------------------------------

EXPORT_MANIFEST_SCHEMA = StructType([
    StructField("report", StringType(), False),
    StructField("rows", LongType(), False),
])


@dataclass
class ReportExport:
    """What an export wrote: a (report, rows) manifest, the folders and the headline row."""

    manifest: DataFrame
    paths: dict[str, str]
    headlines: DataFrame


def export_wage_reports(spark: SparkSession, linked: DataFrame, output_dir: str) -> ReportExport:
    """Validate the linked view and write the detail rows and the two ranked reports as CSV.

    The detail rows stay partitioned (one part file per task); the two small
    ranked reports are written as one sorted file each.
    """
    require_rows(linked, "the skill-linked view")
    code = _code_column(linked)
    _wage_column(linked)
    detail = linked.withColumn("soc_major_group", major_group(F.col(code)))
    by_group = avg_wage_by_major_group(linked)
    top_codes = top_codes_by_wage(linked)
    paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in
             ("detail", "avg_wage_by_major_group", "top_codes_by_wage")}
    write_csv(detail, paths["detail"])
    write_csv(by_group.orderBy("rank"), paths["avg_wage_by_major_group"], single_file=True)
    write_csv(top_codes.orderBy("rank"), paths["top_codes_by_wage"], single_file=True)
    counts = [(name, count_csv_rows(spark, path)) for name, path in paths.items()]
    manifest = spark.createDataFrame(counts, EXPORT_MANIFEST_SCHEMA)
    return ReportExport(manifest, paths, wage_headlines(by_group, top_codes))


# --------------------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------------------

def run_avg_wage_by_major_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean annual wage per major group of the skill-linked rows."""
    return avg_wage_by_major_group(skill_link_rows(spark, data_dir))


def run_top_codes_by_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten child codes by mean annual wage of the skill-linked rows."""
    return top_codes_by_wage(skill_link_rows(spark, data_dir))


def run_wage_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row summary of the two ranked reports."""
    linked = skill_link_rows(spark, data_dir)
    return wage_headlines(avg_wage_by_major_group(linked), top_codes_by_wage(linked))


def run_top_skills_by_parent_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten skills by mean parent wage of the skill-linked rows."""
    return top_skills_by_parent_wage(skill_link_rows(spark, data_dir))


def run_state_ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by their mean wage ratio against the weighted all-state wage."""
    return state_ratio_ranking(state_vs_weighted(curated_wages(spark, data_dir)))


def run_skill_importance_by_major_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance of each skill per major group."""
    return skill_importance_by_major_group(raw_skills(spark, data_dir))


def run_parent_child_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched parents, parents without children and children without parents."""
    return parent_child_coverage(curated_wages(spark, data_dir), raw_skills(spark, data_dir))


def run_export_wage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three report CSVs into a fresh folder under the output root; returns the manifest."""
    export = export_wage_reports(spark, skill_link_rows(spark, data_dir), new_run_folder(spark, "reports"))
    return export.manifest


# --------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------------------

SKILL_IMPORTANCE_BY_MAJOR_GROUP_SQL = with_layers("""
, g AS (SELECT regexp_extract(onet_soc_code, '^([0-9]{2})-', 1) AS soc_major_group, element_id, data_value
        FROM raw_skills WHERE scale_id = 'im')
SELECT soc_major_group, element_id, count(*) AS rows, avg(data_value) AS avg_importance
FROM g WHERE soc_major_group <> '' GROUP BY soc_major_group, element_id""")

PARENT_CHILD_COVERAGE_SQL = with_layers("""
, w AS (SELECT occ_code AS code, count(*) AS wage_rows FROM curated WHERE occ_code IS NOT NULL GROUP BY 1),
s AS (SELECT split_part(onet_soc_code, '.', 1) AS code, count(DISTINCT onet_soc_code) AS child_codes,
             count(*) AS skill_rows FROM raw_skills GROUP BY 1)
SELECT coalesce(w.code, s.code) AS code, coalesce(w.wage_rows, 0) AS wage_rows,
       coalesce(s.child_codes, 0) AS child_codes, coalesce(s.skill_rows, 0) AS skill_rows,
       CASE WHEN coalesce(w.wage_rows, 0) > 0 AND coalesce(s.child_codes, 0) > 0 THEN 'matched'
            WHEN coalesce(w.wage_rows, 0) > 0 THEN 'wages_only' ELSE 'skills_only' END AS status
FROM w FULL OUTER JOIN s ON w.code = s.code""")
