"""Spark SQL of the four published analysis views.

A view reads catalog tables, or straight from landed Parquet files with the
cleaning of the curated layer inside, so that a job can publish its view
without writing tables first. Tests check each view against its DataFrame job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wagewise.functions.numbers import NUMBER_PATTERN
from wagewise.functions.text import UNICODE_WHITESPACE
from wagewise.schema import CURATED_WAGE_COLUMNS, DEFAULT_SCALE, DEFAULT_STATE, PARENT_METRIC_MEASURES, STATE_AVERAGE_NAMES, WAGE_MEASURES
from wagewise.sources.catalog import ensure_namespace, publish_view
from wagewise.sources.tables import table_path

CURATED = "curated"
_SPACES = "".join(f"\\u{ord(c):04x}" for c in UNICODE_WHITESPACE)


def _exact(expr: str) -> str:
    return f"try_cast({expr} AS DECIMAL(38,10))"


def _cents(expr: str) -> str:
    """Rounded to cents, halves away from zero; numbers too large for that stay as they are."""
    return f"coalesce(CAST(round({_exact(expr)}, 2) AS DOUBLE), CAST({expr} AS DOUBLE))"


def _ratio(num: str, den: str) -> str:
    return f"try_divide(CAST({num} AS DOUBLE), CAST(nullif({den}, 0) AS DOUBLE))"


def _ratio_cents(num: str, den: str) -> str:
    """As ``rounded_ratio``: cents from whole-number division of exact sums."""
    near, size = _ratio(num, den), f"abs(nullif({den}, 0))"
    return f"CASE WHEN abs({near}) < 1e15 THEN signum({near}) * ((try_multiply(abs({num}), 200) + {size}) div ({size} * 2)) / 100D ELSE {near} END"


_SUMS = (f"try_sum({_exact('tot_emp')}) AS emp, count(tot_emp) AS emp_rows, "
         + ", ".join(f"try_sum(try_multiply({_exact(c)}, {_exact('tot_emp')})) AS {c}_emp" for c in ("a_mean", "h_mean")))


def view_queries(wages: str, skills: str) -> dict[str, str]:
    """The SELECT of every view over curated wages and raw skills, each a table name or a subquery in brackets."""
    children = f"(SELECT DISTINCT onet_soc_code, split_part(onet_soc_code, '.', 1) AS occ_code FROM {skills})"
    averages = ", ".join(f"avg({source}) AS {name}" for source, name in STATE_AVERAGE_NAMES.items())
    flags = ", ".join(f"CAST(coalesce({c} IN ('true', 't', '1'), false) AS INT) AS {c}_flag" for c in ("annual", "hourly"))
    compared = ", ".join(
        f"{_cents(f'state_{c}_mean - {c}_wage')} AS diff_{name}_mean_wage" for c, name in (("a", "annual"), ("h", "hourly"))) + ", " + ", ".join(
        f"{_cents(f'CASE WHEN {c}_wage > 0 THEN state_{c}_mean / {c}_wage END')} AS ratio_{name}_mean_wage" for c, name in (("a", "annual"), ("h", "hourly")))
    all_states = ", ".join(f"try_sum({c}) OVER (PARTITION BY occ_code) AS all_{c}" for c in ("emp", "emp_rows", "a_mean_emp", "h_mean_emp"))
    return {
        "state_vs_weighted": f"""
WITH states AS (
  SELECT occ_code, prim_state, min(occ_title) AS occ_title, sum(tot_emp) AS state_tot_emp,
         avg(a_mean) AS state_a_mean, avg(h_mean) AS state_h_mean, {_SUMS}
  FROM {wages} WHERE occ_code != '00-0000' GROUP BY ALL),
compared AS (SELECT *, {all_states} FROM states),
valued AS (SELECT *, {_ratio('all_a_mean_emp', 'all_emp')} AS a_wage, {_ratio('all_h_mean_emp', 'all_emp')} AS h_wage FROM compared)
SELECT occ_code, occ_title, prim_state, state_tot_emp, state_a_mean, state_h_mean, CAST(all_emp AS DOUBLE) AS total_emp_all_states,
       {_ratio_cents('all_emp', 'all_emp_rows')} AS avg_emp_all_states,
       {_ratio_cents('all_a_mean_emp', 'all_emp')} AS weighted_annual_mean_wage,
       {_ratio_cents('all_h_mean_emp', 'all_emp')} AS weighted_hourly_mean_wage, {compared}
FROM valued""",
        "weighted_avg_over_children": f"""
WITH codes AS (SELECT occ_code, min(occ_title) AS occ_title, {_SUMS} FROM {wages} GROUP BY occ_code)
SELECT occ_code, onet_soc_code, occ_title, {_cents('emp')} AS total_emp_sum, {_ratio_cents('emp', 'emp_rows')} AS total_emp_avg,
       {_ratio_cents('a_mean_emp', 'emp')} AS weighted_annual_mean_wage, {_ratio_cents('h_mean_emp', 'emp')} AS weighted_hourly_mean_wage
FROM codes JOIN {children} USING (occ_code)""",
        "state_avg_over_children": f"""
WITH codes AS (SELECT occ_code, annual, hourly, min(occ_title) AS occ_title, {averages}
               FROM {wages} WHERE prim_state = '{DEFAULT_STATE}' GROUP BY occ_code, annual, hourly)
SELECT occ_code, onet_soc_code, occ_title, {", ".join(STATE_AVERAGE_NAMES.values())}, {flags}
FROM codes JOIN {children} USING (occ_code)""",
        "skills_with_parent_wages": f"""
WITH parents AS (SELECT occ_code, prim_state, min(occ_title) AS oews_occ_title, {", ".join(f"avg({m}) AS {m}" for m in PARENT_METRIC_MEASURES)}
                 FROM {wages} WHERE prim_state = '{DEFAULT_STATE}' GROUP BY occ_code, prim_state),
rated AS (SELECT *, split_part(onet_soc_code, '.', 1) AS occ_code FROM {skills} WHERE scale_id = '{DEFAULT_SCALE}')
SELECT onet_soc_code, title AS onet_job_title, element_id AS skill_id, element_name AS skill_description, scale_id AS proficiency_lvl_id,
       occ_code AS oews_occ_code, oews_occ_title, prim_state, {", ".join(PARENT_METRIC_MEASURES)}
FROM rated JOIN parents USING (occ_code)""",
    }


def _landed_wages(data_dir: str) -> str:
    """A subquery that cleans landed wage rows as the curated layer does."""
    def cleaned(column: str) -> str:
        text = f"btrim(lower({column}), '{_SPACES}')"
        if column in WAGE_MEASURES:
            return f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END AS {column}"
        return f"nullif({text}, '') AS {column}"
    return f"(SELECT {', '.join(map(cleaned, CURATED_WAGE_COLUMNS))} FROM parquet.`{table_path(data_dir, 'wage_estimates')}`)"


def _landed_skills(data_dir: str) -> str:
    columns = ", ".join(f"lower({c}) AS {c}" for c in ("onet_soc_code", "title", "element_id", "element_name", "scale_id"))
    return f"(SELECT {columns} FROM parquet.`{table_path(data_dir, 'skill_ratings')}`)"


def publish_from_landed(spark: SparkSession, data_dir: str, name: str) -> None:
    """Create or replace one view over the landed files of a data folder."""
    ensure_namespace(spark, CURATED)
    publish_view(spark, f"{CURATED}.{name}", view_queries(_landed_wages(data_dir), _landed_skills(data_dir))[name])
