"""Raw-layer data checks and the health scorecard.

The checks read the landed tables (or their raw layer, lower-cased) and
return small result tables; they do not change any data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.functions.codes import is_valid_code
from wagewise.operators.checks import (
    any_fails_number_rule,
    check_duplicate_keys,
    check_duplicate_skill_keys,
    check_key_pattern,
    check_non_numeric,
    row_counts,
    row_digest,
)
from wagewise.plans.layers import raw_layer
from wagewise.plans.sql_common import NUMBER_REGEX_SQL, WHITESPACE_SQL
from wagewise.schema import SKILL_KEY, SKILL_TABLE, WAGE_KEY, WAGE_MEASURES, WAGE_TABLE
from wagewise.sources.tables import read_skills, read_wages


def code_pattern_report(raw_wages: DataFrame, raw_skills: DataFrame) -> DataFrame:
    """Invalid wage and skill codes (raw layer: lower-cased, untrimmed) with row counts."""
    return check_key_pattern(raw_wages, "occ_code", WAGE_TABLE) \
        .unionByName(check_key_pattern(raw_skills, "onet_soc_code", SKILL_TABLE))


def health_scorecard(raw: DataFrame, table_name: str, code_column: str, key: list[str],
                     measures: list[str] | None = None) -> DataFrame:
    """Failing row counts per check for one raw table, with the table size.

    Rows are first collapsed to distinct full rows with their counts; every
    check is then a weighted count over those, and the key check one more
    aggregation per key. Both results already carry the table size, so they
    are stacked, never joined.
    """
    failing = [any_fails_number_rule(measures).alias("_non_numeric")] if measures else []
    per_row = row_counts(raw.select(*key, (~is_valid_code(F.col(code_column))).alias("_bad"), *failing, row_digest(raw.columns).alias("_row")), "_row_count")
    row_stats = per_row.agg(
        F.sum("_row_count").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("_bad"), F.col("_row_count"))).alias("bad_code"),
        *([F.sum(F.when(F.col("_non_numeric"), F.col("_row_count"))).alias("non_numeric")] if measures else []),
    )
    checks = [("bad_code", F.col("bad_code")), ("duplicate_row", F.col("rows") - F.col("distinct_rows"))]
    if measures:
        checks.append(("non_numeric", F.col("non_numeric")))
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), expr.alias("failing_rows"))
                                  for name, expr in checks]))
    row_checks = row_stats.select(stacked.alias("c"), "rows") \
        .select(F.col("c.check_name").alias("check_name"), F.col("c.failing_rows").alias("failing_rows"), "rows")
    per_key = per_row.groupBy(*key).agg(F.sum("_row_count").alias("k"))
    key_check = per_key.agg(F.sum(F.when(F.col("k") >= 2, F.col("k"))).alias("failing_rows"),
                            F.sum("k").alias("rows")) \
        .select(F.lit("duplicate_key").alias("check_name"), "failing_rows", "rows")
    both = row_checks.unionByName(key_check)
    return both.select(F.lit(table_name).alias("table_name"), "check_name",
                       F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows"),
                       F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def run_check_code_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation codes that are not NN-NNNN or NN-NNNN.NN in the raw wage and skill rows."""
    return code_pattern_report(raw_layer(read_wages(spark, data_dir)), raw_layer(read_skills(spark, data_dir)))


def run_check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage keys held by more than one landed row."""
    return check_duplicate_keys(read_wages(spark, data_dir), WAGE_KEY)


def run_check_duplicate_skill_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill keys held by more than one landed row."""
    return check_duplicate_skill_keys(read_skills(spark, data_dir), SKILL_KEY)


def run_check_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure column, landed values that the number rule discards."""
    return check_non_numeric(read_wages(spark, data_dir), WAGE_MEASURES)


def run_raw_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health scorecard of both raw tables."""
    wages = health_scorecard(raw_layer(read_wages(spark, data_dir)), WAGE_TABLE, "occ_code", WAGE_KEY,
                             WAGE_MEASURES)
    skills = health_scorecard(raw_layer(read_skills(spark, data_dir)), SKILL_TABLE, "onet_soc_code", SKILL_KEY)
    return wages.unionByName(skills)


# Reference SQL (DuckDB) for the checks.
_CODE_RE = "[0-9]{2}-[0-9]{4}([.][0-9]{2})?"

CHECK_CODE_PATTERN_SQL = f"""
SELECT 'wage_estimates' AS table_name, 'occ_code' AS column_name, lower(occ_code) AS value, count(*) AS rows
FROM wage_estimates WHERE NOT coalesce(regexp_full_match(lower(occ_code), '{_CODE_RE}'), false) GROUP BY 3
UNION ALL
SELECT 'skill_ratings', 'onet_soc_code', lower(onet_soc_code), count(*)
FROM skill_ratings WHERE NOT coalesce(regexp_full_match(lower(onet_soc_code), '{_CODE_RE}'), false) GROUP BY 3"""

CHECK_DUPLICATE_KEYS_SQL = """
WITH d AS (SELECT area, naics, own_code, occ_code, count(*) AS n_distinct
           FROM (SELECT DISTINCT * FROM wage_estimates) GROUP BY ALL)
SELECT w.area, w.naics, w.own_code, w.occ_code, count(*) AS rows, count(DISTINCT w.source_file) AS files,
       count(*) - any_value(d.n_distinct) AS identical
FROM wage_estimates w JOIN d
  ON w.area IS NOT DISTINCT FROM d.area AND w.naics IS NOT DISTINCT FROM d.naics
 AND w.own_code IS NOT DISTINCT FROM d.own_code AND w.occ_code IS NOT DISTINCT FROM d.occ_code
GROUP BY w.area, w.naics, w.own_code, w.occ_code HAVING count(*) >= 2"""

CHECK_DUPLICATE_SKILL_KEYS_SQL = """
SELECT onet_soc_code, element_id, scale_id, count(*) AS rows, count(DISTINCT data_value) AS distinct_values
FROM skill_ratings GROUP BY ALL HAVING count(*) >= 2"""

CHECK_NON_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, v AS value, count(*) AS rows FROM "
    f"(SELECT trim({c}, {WHITESPACE_SQL}) AS v FROM wage_estimates) "
    f"WHERE v <> '' AND NOT regexp_full_match(v, '{NUMBER_REGEX_SQL}') GROUP BY v"
    for c in WAGE_MEASURES)
