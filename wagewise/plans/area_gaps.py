"""Metropolitan against nonmetropolitan wages of an occupation within a state.

Wage rows carry an area type (2 state, 4 metropolitan, 6 nonmetropolitan).
For each occupation and state, the employment-weighted mean annual and
hourly wages of metropolitan and of nonmetropolitan areas are compared as a
difference and a ratio. Everything comes out of one hash aggregation at
(occupation, state) grain with conditional sums, so the rows are scanned
and shuffled once, after map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.functions.numbers import benchmark_diff, benchmark_ratio, round_half_up
from wagewise.operators.aggregates import exact, finish_weighted_mean
from wagewise.operators.cleaning import exclude_total_rows
from wagewise.operators.ranking import sort_by_keys
from wagewise.plans.layers import curate_wage_frame, raw_layer
from wagewise.plans.sql_common import CURATED_WAGES_SQL, clean_text_sql, round2_sql
from wagewise.sources.tables import read_wages

# Area type codes compared (as landed text).
METRO = "4"
NONMETRO = "6"


def with_area_type(landed: DataFrame) -> DataFrame:
    """Curated wage columns plus the cleaned area type."""
    return curate_wage_frame(raw_layer(landed), keep_text=("area_type",))


def area_type_wage_gap(rows: DataFrame) -> DataFrame:
    """Weighted metro and nonmetro wages per (occ_code, prim_state), with their gap and ratio.

    ``rows`` are curated wage rows with a cleaned ``area_type`` column.
    """
    keyed = exclude_total_rows(rows.where(F.col("occ_code").isNotNull()))
    w = exact(F.col("tot_emp"))

    def side(code: str, prefix: str) -> list:
        in_side = F.col("area_type") == F.lit(code)
        return [
            F.sum(F.when(in_side, w)).alias(f"{prefix}_emp"),
            *[F.sum(F.when(in_side, exact(F.col(wage)) * w)).alias(f"{prefix}_{wage[0]}_num") for wage in ("a_mean", "h_mean")],
            *[F.sum(F.when(in_side & F.col(wage).isNotNull(), w)).alias(f"{prefix}_{wage[0]}_emp") for wage in ("a_mean", "h_mean")],
        ]

    sums = keyed.groupBy("occ_code", "prim_state").agg(*side(METRO, "metro"), *side(NONMETRO, "nonmetro"))
    metro_a = finish_weighted_mean(F.col("metro_a_num"), F.col("metro_a_emp"))
    metro_h = finish_weighted_mean(F.col("metro_h_num"), F.col("metro_h_emp"))
    non_a = finish_weighted_mean(F.col("nonmetro_a_num"), F.col("nonmetro_a_emp"))
    non_h = finish_weighted_mean(F.col("nonmetro_h_num"), F.col("nonmetro_h_emp"))
    return sums.select(
        "occ_code", "prim_state",
        F.col("metro_emp").cast("double").alias("metro_tot_emp"),
        F.col("nonmetro_emp").cast("double").alias("nonmetro_tot_emp"),
        round_half_up(metro_a).alias("metro_annual_mean_wage"),
        round_half_up(non_a).alias("nonmetro_annual_mean_wage"),
        benchmark_diff(metro_a, non_a).alias("gap_annual_mean_wage"),
        benchmark_ratio(metro_a, non_a).alias("ratio_annual_mean_wage"),
        round_half_up(metro_h).alias("metro_hourly_mean_wage"),
        round_half_up(non_h).alias("nonmetro_hourly_mean_wage"),
        benchmark_diff(metro_h, non_h).alias("gap_hourly_mean_wage"),
        benchmark_ratio(metro_h, non_h).alias("ratio_hourly_mean_wage"),
    )


def run_area_type_wage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro against nonmetro weighted wages per occupation and state over a data folder."""
    return sort_by_keys(area_type_wage_gap(with_area_type(read_wages(spark, data_dir))), ["occ_code", "prim_state"])


def _gap_sql() -> str:
    base = CURATED_WAGES_SQL.replace("\nFROM wage_estimates",
                                     f", {clean_text_sql('lower(area_type)')} AS area_type\nFROM wage_estimates")

    def wmean(code: str, col: str) -> str:
        return (f"sum(CASE WHEN area_type = '{code}' THEN {col} * tot_emp END) / "
                f"nullif(sum(CASE WHEN area_type = '{code}' AND {col} IS NOT NULL THEN tot_emp END), 0)")

    return f"""
WITH rows AS ({base}),
s AS (SELECT occ_code, prim_state,
             sum(CASE WHEN area_type = '{METRO}' THEN tot_emp END) AS metro_tot_emp,
             sum(CASE WHEN area_type = '{NONMETRO}' THEN tot_emp END) AS nonmetro_tot_emp,
             {wmean(METRO, 'a_mean')} AS ma, {wmean(NONMETRO, 'a_mean')} AS na,
             {wmean(METRO, 'h_mean')} AS mh, {wmean(NONMETRO, 'h_mean')} AS nh
      FROM rows WHERE occ_code IS NOT NULL AND occ_code <> '00-0000' GROUP BY occ_code, prim_state)
SELECT occ_code, prim_state, metro_tot_emp, nonmetro_tot_emp,
       {round2_sql('ma')} AS metro_annual_mean_wage, {round2_sql('na')} AS nonmetro_annual_mean_wage,
       {round2_sql('ma - na')} AS gap_annual_mean_wage,
       CASE WHEN na > 0 THEN {round2_sql('ma / na')} END AS ratio_annual_mean_wage,
       {round2_sql('mh')} AS metro_hourly_mean_wage, {round2_sql('nh')} AS nonmetro_hourly_mean_wage,
       {round2_sql('mh - nh')} AS gap_hourly_mean_wage,
       CASE WHEN nh > 0 THEN {round2_sql('mh / nh')} END AS ratio_hourly_mean_wage
FROM s ORDER BY occ_code, prim_state"""


# Reference SQL (DuckDB) for the metro against nonmetro comparison.
AREA_TYPE_WAGE_GAP_SQL = _gap_sql()
