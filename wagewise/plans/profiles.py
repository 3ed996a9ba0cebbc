"""Profile jobs over the landed wage and skill tables, and the combined raw-layer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.functions.numbers import parse_number
from wagewise.functions.text import unicode_trim
from wagewise.operators import profiling as prof
from wagewise.operators.stats import cramers_v, pairwise_spearman
from wagewise.plans.layers import curated_wages, raw_layer
from wagewise.plans.sql_common import CURATED_WAGES_SQL, NUMBER_REGEX_SQL, WHITESPACE_SQL
from wagewise.schema import (
    CATEGORICAL_WAGE_COLUMNS,
    CURATED_WAGE_COLUMNS,
    SKILL_TABLE,
    TITLE_COLUMNS,
    WAGE_MEASURES,
    WAGE_TABLE,
)
from wagewise.session import stored
from wagewise.sources.tables import read_skills, read_wages

HISTOGRAM_PAIRS = (("tot_emp", "a_mean"), ("a_mean", "h_mean"))


def _text_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def categorical_view(wages: DataFrame, columns=CATEGORICAL_WAGE_COLUMNS) -> DataFrame:
    """Categorical wage columns trimmed, lower-cased, blanks NULL."""
    return wages.select(*[F.nullif(F.lower(unicode_trim(F.col(c))), F.lit("")).alias(c) for c in columns])


def run_profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_overview(read_wages(spark, data_dir))


def run_profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_sample(read_wages(spark, data_dir), ["source_file", "sheet_row"])


def run_profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_duplicate_rows(read_skills(spark, data_dir))


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_columns(read_wages(spark, data_dir))


def run_profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_columns(read_wages(spark, data_dir), approx=True)


def run_profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    wages = read_wages(spark, data_dir)
    return prof.profile_types(wages, _text_cols(wages))


def run_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_numeric(curated_wages(spark, data_dir), WAGE_MEASURES)


def run_profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_numeric(curated_wages(spark, data_dir), WAGE_MEASURES, approx=True)


def run_profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    wages = read_wages(spark, data_dir)
    return prof.profile_frequencies(wages, _text_cols(wages))


def run_profile_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    wages = read_wages(spark, data_dir)
    return prof.profile_heavy_hitters(wages, _text_cols(wages))


def run_profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_histogram(curated_wages(spark, data_dir), WAGE_MEASURES)


def run_profile_histogram_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_histogram_pairs(curated_wages(spark, data_dir), HISTOGRAM_PAIRS)


def run_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_text(read_wages(spark, data_dir), TITLE_COLUMNS)


def run_profile_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_words(read_wages(spark, data_dir), TITLE_COLUMNS)


def run_profile_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_characters(read_wages(spark, data_dir), TITLE_COLUMNS)


def run_profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_correlations(curated_wages(spark, data_dir), WAGE_MEASURES)


def run_profile_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise_spearman(curated_wages(spark, data_dir), WAGE_MEASURES)


def run_profile_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    return cramers_v(categorical_view(read_wages(spark, data_dir)), CATEGORICAL_WAGE_COLUMNS)


def run_profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_missing_patterns(curated_wages(spark, data_dir), CURATED_WAGE_COLUMNS)


def run_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_alerts(curated_wages(spark, data_dir), WAGE_MEASURES)


# --------------------------------------------------------------------------------------
# The combined report over both raw tables
# --------------------------------------------------------------------------------------

def _as_report(table: str, section: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(section).alias("section"),
                     F.to_json(F.struct(*df.columns)).alias("row"))


def profile_table(df: DataFrame, table: str, order_by: list[str], measures: list[str] | None = None) -> DataFrame:
    """Every profile section of one table as (table_name, section, row as JSON).

    ``measures`` are text columns to read as numbers; without them, the table's own number columns are profiled.
    The values of all columns are counted once, and most sections follow from these counts.
    """
    texts = _text_cols(df)
    kinds = dict(df.dtypes)
    num_cols = measures or [c for c, kind in kinds.items() if kind in ("double", "int", "bigint", "float")]
    counts = prof.value_counts(df)
    repeated = stored(prof.profile_duplicate_rows(df))
    sections = [
        ("overview", prof.profile_overview(df, counts, repeated)),
        ("sample", prof.profile_sample(df, order_by)),
        ("duplicate_rows", repeated),
        ("columns", prof.profile_columns(df, approx=True, counts=counts)),
        ("types", prof.profile_types(df, texts, counts=counts)),
        ("frequencies", prof.profile_frequencies(df, texts, counts=counts)),
        ("text", prof.profile_text(df, texts, counts=counts)),
        ("missing_patterns", prof.profile_missing_patterns(df)),
    ]
    if num_cols:
        # Written once, so that parsing the numbers isn't repeated for every section.
        numbers = stored(df.select(*[(parse_number(F.col(c)) if c in texts else F.col(c).cast("double")).alias(c) for c in num_cols]))
        sections += [
            ("numeric", prof.profile_numeric(numbers, num_cols, approx=True)),
            ("histogram", prof.profile_histogram(numbers, num_cols)),
            ("correlations", prof.profile_correlations(numbers, num_cols)),
        ]
    out = None
    for name, frame in sections:
        part = _as_report(table, name, frame)
        out = part if out is None else out.unionByName(part)
    return out


def run_profile_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory profile of both raw tables as one long report (one job per action)."""
    wages = raw_layer(read_wages(spark, data_dir))
    skills = raw_layer(read_skills(spark, data_dir))
    wage_report = profile_table(wages, WAGE_TABLE, ["source_file", "sheet_row"], measures=WAGE_MEASURES)
    skill_report = profile_table(skills, SKILL_TABLE, ["source_file", "onet_soc_code", "element_id", "scale_id"])
    return wage_report.unionByName(skill_report)


# --------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------------------

_WAGE_TEXT = [
    "source_file", "area", "area_title", "area_type", "prim_state", "naics", "naics_title", "i_group",
    "own_code", "occ_code", "occ_title", "o_group", "tot_emp", "emp_prse", "jobs_1000", "loc_quotient",
    "pct_total", "pct_rpt", "h_mean", "a_mean", "mean_prse", "h_pct10", "h_pct25", "h_median", "h_pct75",
    "h_pct90", "a_pct10", "a_pct25", "a_median", "a_pct75", "a_pct90", "annual", "hourly",
]


def _unpivot_text(columns, expr="{c}") -> str:
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {expr.format(c=c)} AS value FROM wage_estimates"
                                for c in columns)


PROFILE_FREQUENCIES_SQL = f"""
WITH v AS ({_unpivot_text(_WAGE_TEXT)}),
c AS (SELECT column_name, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count,
       count / (SELECT count(*) FROM wage_estimates) AS share
FROM r WHERE rank <= 10"""

PROFILE_TEXT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count({c}) AS non_null,
       count(*) FILTER (WHERE trim({c}, {WHITESPACE_SQL}) = '') AS blank,
       CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length,
       avg(length({c})) AS mean_length
FROM wage_estimates""" for c in TITLE_COLUMNS)

PROFILE_WORDS_SQL = f"""
WITH v AS ({_unpivot_text(TITLE_COLUMNS)}),
w AS (SELECT column_name, lower(unnest(regexp_extract_all(value, '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM v
      WHERE value IS NOT NULL),
c AS (SELECT column_name, word, count(*) AS count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, word) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10"""

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS missing, min({c}) AS min,
       max({c}) AS max, sum({c}) AS sum, avg({c}) AS mean, stddev_samp({c}) AS std,
       quantile_cont({c}, 0.05) AS p05, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, quantile_cont({c}, 0.95) AS p95,
       quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr,
       CASE WHEN var_pop({c}) > 0 THEN skewness({c}) END AS skewness,
       CASE WHEN var_pop({c}) > 0 AND count({c}) >= 4 THEN kurtosis({c}) END AS kurtosis,
       CASE WHEN count({c}) > 0 THEN count(*) FILTER (WHERE {c} = 0) END AS zeros,
       CASE WHEN count({c}) > 0 THEN count(*) FILTER (WHERE {c} < 0) END AS negatives
FROM ({CURATED_WAGES_SQL})""" for c in WAGE_MEASURES)

PROFILE_CORRELATIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN corr({b}, {a}) END AS pearson
FROM ({CURATED_WAGES_SQL})""" for i, a in enumerate(WAGE_MEASURES) for b in WAGE_MEASURES[i + 1:])

PROFILE_TYPES_SQL = f"""
WITH v AS ({_unpivot_text(_WAGE_TEXT, "trim({c}, " + WHITESPACE_SQL + ")")}),
s AS (SELECT column_name, count(*) FILTER (WHERE value <> '') AS non_blank,
             count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '{NUMBER_REGEX_SQL}')) AS numeric,
             count(*) FILTER (WHERE value <> '' AND lower(value) NOT IN ('true', 'false', 't', 'f')) AS non_boolean,
             count(DISTINCT value) AS "distinct"
      FROM v GROUP BY column_name)
SELECT column_name, non_blank, CASE WHEN non_blank > 0 THEN numeric / non_blank END AS numeric_share, "distinct",
       CASE WHEN non_blank = 0 THEN 'empty' WHEN non_boolean = 0 THEN 'boolean'
            WHEN numeric / non_blank >= 0.95 THEN 'numeric' WHEN "distinct" <= 50 THEN 'categorical'
            ELSE 'text' END AS inferred_type
FROM s"""
