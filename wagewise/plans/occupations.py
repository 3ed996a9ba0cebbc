"""Occupation codes as a whole: published totals against their details, and codes recovered from titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.functions.codes import is_valid_code, major_group
from wagewise.operators.aggregates import exact_sum
from wagewise.plans.revisions import CLEANED_WAGE_ROWS_SQL, UPSERT_WAGE_REVISIONS_SQL, clean_wage_rows, current_wages
from wagewise.schema import WAGE_KEY
from wagewise.sources.catalog import ensure_namespace, write_table
from wagewise.sources.tables import read_wages

ALL_OCCUPATIONS = "00-0000"
UNREPAIRED_TABLE = "curated.unrepaired_wage_rows"

_TOTAL, _DETAIL = r"^[0-9]{2}-0000\z", r"^[0-9]{2}-[0-9]{4}\z"


def reconcile_occupation_totals(latest: DataFrame) -> DataFrame:
    """Every published total of employment beside the sum of its detailed occupations.

    Each detailed row counts for its major group and for all occupations, and
    each total for itself, so one aggregation brings both together; nothing is joined.
    """
    place = ["area", "naics", "own_code"]
    total, detail = F.col("occ_code").rlike(_TOTAL), F.col("occ_code").rlike(_DETAIL)
    above = F.array_distinct(F.array(F.concat(major_group(F.col("occ_code")), F.lit("-0000")), F.lit(ALL_OCCUPATIONS)))
    levels = latest.where(total | detail).select(*place, F.explode(F.when(total, F.array("occ_code")).otherwise(above)).alias("occ_code"),
                                                 F.when(total, F.col("tot_emp")).alias("published"), F.when(~total, F.col("tot_emp")).alias("detailed"),
                                                 total.alias("is_total"))
    sums = levels.groupBy(*place, "occ_code").agg(
        F.max("is_total").alias("is_total"), F.max("published").alias("published_emp"), exact_sum(F.col("detailed")).alias("detailed_emp"),
        F.count_if(~F.col("is_total")).alias("detailed_rows"), F.count_if(~F.col("is_total") & F.col("detailed").isNull()).alias("missing_rows"))
    return sums.where("is_total").select(*place, "occ_code", "published_emp", "detailed_emp", (F.col("published_emp") - F.col("detailed_emp")).alias("gap"),
                                         "detailed_rows", "missing_rows")


def repair_occupation_codes(cleaned: DataFrame) -> DataFrame:
    """Every row without a valid occupation code, with the code that its title has elsewhere, if there is exactly one."""
    valid = is_valid_code(F.col("occ_code"))
    titles = (cleaned.where(valid & F.col("occ_title").isNotNull()).select("occ_title", "occ_code").distinct()
              .groupBy("occ_title").agg(F.count("*").alias("codes"), F.min("occ_code").alias("code")))
    broken = cleaned.where(~valid).select("source_file", "sheet_row", "occ_code", "occ_title").distinct()
    candidates = F.coalesce("codes", F.lit(0)).cast("long")
    return broken.join(titles, "occ_title", "left").select(
        "source_file", "sheet_row", "occ_code", "occ_title", candidates.alias("candidates"), F.when(candidates == 1, F.col("code")).alias("repaired_code"))


def run_reconcile_occupation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment totals against their details, from the latest version of every wage key of a data folder."""
    return reconcile_occupation_totals(current_wages(spark, data_dir, "tot_emp"))


def run_repair_occupation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired codes for the landed wage rows of a data folder; rows that stay without one go to a quarantine table."""
    repaired = repair_occupation_codes(clean_wage_rows(read_wages(spark, data_dir)))
    ensure_namespace(spark, "curated")
    write_table(repaired.where(F.col("repaired_code").isNull()), UNREPAIRED_TABLE, require_rows=False)
    return repaired


# Reference SQL (DuckDB) for both jobs.
RECONCILE_OCCUPATION_TOTALS_SQL = f"""
WITH latest AS ({UPSERT_WAGE_REVISIONS_SQL}),
totals AS (SELECT * FROM latest WHERE regexp_full_match(occ_code, '[0-9]{{2}}-0000')),
details AS (SELECT * FROM latest WHERE regexp_full_match(occ_code, '[0-9]{{2}}-[0-9]{{4}}') AND occ_code NOT LIKE '%-0000')
SELECT t.area, t.naics, t.own_code, t.occ_code, any_value(t.tot_emp) AS published_emp, sum(d.tot_emp) AS detailed_emp,
       any_value(t.tot_emp) - sum(d.tot_emp) AS gap, count(d.occ_code) AS detailed_rows,
       count(d.occ_code) - count(d.tot_emp) AS missing_rows
FROM totals t LEFT JOIN details d
  ON t.area IS NOT DISTINCT FROM d.area AND t.naics IS NOT DISTINCT FROM d.naics AND t.own_code IS NOT DISTINCT FROM d.own_code
 AND (t.occ_code = '{ALL_OCCUPATIONS}' OR left(t.occ_code, 2) = left(d.occ_code, 2))
GROUP BY {", ".join(f"t.{c}" for c in WAGE_KEY)}"""

_VALID_SQL = r"coalesce(regexp_full_match(occ_code, '[0-9]{2}-[0-9]{4}(\.[0-9]{2})?'), false)"
REPAIR_OCCUPATION_CODES_SQL = f"""
WITH cleaned AS ({CLEANED_WAGE_ROWS_SQL})
SELECT DISTINCT b.source_file, b.sheet_row, b.occ_code, b.occ_title, coalesce(t.n, 0) AS candidates,
       CASE WHEN t.n = 1 THEN t.code END AS repaired_code
FROM (SELECT * FROM cleaned WHERE NOT {_VALID_SQL}) b
LEFT JOIN (SELECT occ_title, count(DISTINCT occ_code) AS n, min(occ_code) AS code FROM cleaned WHERE {_VALID_SQL} GROUP BY occ_title) t
  ON t.occ_title = b.occ_title"""
