"""Wages by industry, and the states in which an occupation is most concentrated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagewise.functions.numbers import benchmark_diff, benchmark_ratio, parse_number, rounded_ratio, safe_divide
from wagewise.operators.aggregates import exact
from wagewise.operators.cleaning import exclude_total_rows
from wagewise.plans.layers import curate_wage_frame, raw_layer
from wagewise.sources.tables import read_wages

CROSS_INDUSTRY = "000000"
NATIONAL = "us"
LEADERS = 10
_WAGES = {"annual": "a_mean", "hourly": "h_mean"}


def industry_wage_premium(rows: DataFrame) -> DataFrame:
    """Each industry's weighted wage for an occupation against that of all industries together.

    ``rows`` are curated wage rows with a cleaned ``naics`` column. Only the
    employment of rows that have a wage divides it.
    """
    weight = exact(F.col("tot_emp"))
    sums = [F.try_sum(F.try_multiply(exact(F.col(c)), weight)).alias(f"{name}_sum") for name, c in _WAGES.items()]
    sums += [F.try_sum(F.when(F.col(c).isNotNull(), weight)).alias(f"{name}_weight") for name, c in _WAGES.items()]
    keyed = exclude_total_rows(rows.where(F.col("occ_code").isNotNull() & F.col("naics").isNotNull()))
    groups = keyed.groupBy("occ_code", "naics").agg(F.min("occ_title").alias("occ_title"), F.try_sum(weight).cast("double").alias("tot_emp"), *sums)
    occupation = Window.partitionBy("occ_code")
    of_all = {f"all_{c}": F.max(F.when(F.col("naics") == CROSS_INDUSTRY, F.col(c))).over(occupation)
              for name in _WAGES for c in (f"{name}_sum", f"{name}_weight")}

    def mean(name: str) -> Column:
        return safe_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_weight").cast("double"))

    def columns(prefix: str, value) -> list[Column]:
        return [value(name).alias(f"{prefix}_{name}_mean_wage") for name in _WAGES]
    return groups.withColumns(of_all).where(F.col("naics") != CROSS_INDUSTRY).select(
        "occ_code", "naics", "occ_title", "tot_emp",
        *columns("weighted", lambda n: rounded_ratio(F.col(f"{n}_sum"), F.col(f"{n}_weight"))),
        *columns("cross_industry", lambda n: rounded_ratio(F.col(f"all_{n}_sum"), F.col(f"all_{n}_weight"))),
        *columns("diff", lambda n: benchmark_diff(mean(n), mean(f"all_{n}"))),
        *columns("ratio", lambda n: benchmark_ratio(mean(n), mean(f"all_{n}"))))


def location_quotient_leaders(rows: DataFrame, k: int = LEADERS) -> DataFrame:
    """The ``k`` states with the highest employment-weighted location quotient of each occupation, ties by state."""
    keyed = exclude_total_rows(rows.where(F.col("occ_code").isNotNull() & (F.col("prim_state") != NATIONAL)))
    both = keyed.where(F.col("loc_quotient").isNotNull() & F.col("tot_emp").isNotNull())
    weight = exact(F.col("tot_emp"))
    states = both.groupBy("occ_code", "prim_state").agg(F.try_sum(weight).alias("weight"), F.try_sum(F.try_multiply(exact(F.col("loc_quotient")), weight)).alias("sum"))
    # A hundred times the quotient, rounded to cents, is the quotient rounded to four decimals.
    quotient = F.round(rounded_ratio(F.col("sum") * 100, F.col("weight")) / 100, 4)
    valued = states.where(F.col("weight") != 0).select("occ_code", "prim_state", quotient.alias("loc_quotient"), F.col("weight").cast("double").alias("tot_emp"))
    rank = F.row_number().over(Window.partitionBy("occ_code").orderBy(F.desc("loc_quotient"), "prim_state"))
    return valued.select("occ_code", "prim_state", rank.alias("rank"), "loc_quotient", "tot_emp").where(F.col("rank") <= k)


def _with(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return curate_wage_frame(raw_layer(read_wages(spark, data_dir)), keep_text=columns)


def run_industry_wage_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry wages against the cross-industry wage of the same occupation over a data folder."""
    return industry_wage_premium(_with(spark, data_dir, "naics"))


def run_location_quotient_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The states in which each occupation is most concentrated over a data folder."""
    rows = _with(spark, data_dir, "loc_quotient")
    return location_quotient_leaders(rows.withColumn("loc_quotient", parse_number(F.col("loc_quotient"))))
