"""Wage percentiles of whole workforces.

Percentiles are published per area, industry and ownership, and can't be
averaged. So each published row is spread back over its workers, every one
taken to earn the published percentile nearest in rank, and the percentiles are taken again from all workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagewise.plans.revisions import TOP_CODE, clean_wage_rows, latest_versions
from wagewise.plans.sql_common import clean_text_sql, parse_number_sql, trim_sql
from wagewise.schema import WAGE_KEY
from wagewise.sources.tables import read_wages

# Of every 40 workers of a row, so many earn each published percentile.
WORKERS_OF_40 = {"a_pct10": 7, "a_pct25": 8, "a_median": 10, "a_pct75": 8, "a_pct90": 7}
# A percentile is the lowest wage that covers so many of every 40 workers.
COVERED_OF_40 = {"a_pct10": 4, "a_pct25": 10, "a_median": 20, "a_pct75": 30, "a_pct90": 36}


def _times(count: int) -> Column:
    return F.lit(count).cast("decimal(2,0)")


def pooled_percentiles(latest: DataFrame) -> DataFrame:
    """(occ_code, prim_state, workers, percentiles) from the latest version of every wage key.

    Wages above the published range must be NaN in ``latest``; a percentile among them is NULL. Rows without a state, employment above
    zero or any of the percentiles are left out. Employment is summed exactly; numbers of 1e18 and more count as missing.
    Rows are first added up per wage, so a window holds only the different wages of one occupation in one state.
    """
    group = ["occ_code", "prim_state"]
    rows = latest.select(*group, *WORKERS_OF_40, F.col("tot_emp").try_cast("decimal(28,10)").alias("emp")) \
        .dropna(subset=["prim_state", "emp"]).where("emp > 0")
    rows = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in WORKERS_OF_40))
    shares = F.array(*[F.struct(F.col(c).alias("wage"), (F.col("emp") * _times(n)).alias("fortieths")) for c, n in WORKERS_OF_40.items()])
    per_wage = rows.select(*group, F.explode(shares).alias("s")).groupBy(*group, F.col("s.wage").alias("wage")).agg(F.sum("s.fortieths").alias("fortieths"))
    up_to = Window.partitionBy(*group).orderBy("wage").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_wage.withColumn("covered", F.sum("fortieths").over(up_to))
    # The shares of a row add up to 40 fortieths of each worker.
    workers = (F.sum("fortieths").over(Window.partitionBy(*group)) / _times(40)).cast("decimal(34,10)")
    found = running.withColumn("workers", workers).groupBy(*group).agg(
        F.first("workers").cast("double").alias("workers"),
        *[F.min(F.when(F.col("covered") >= F.col("workers") * _times(n), F.col("wage"))).alias(c) for c, n in COVERED_OF_40.items()])
    return found.select(*group, "workers", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in COVERED_OF_40])


def run_pooled_wage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual wage percentiles of each occupation in each state over a data folder."""
    cleaned = clean_wage_rows(read_wages(spark, data_dir), top_coded=list(WORKERS_OF_40))
    needed = cleaned.select(*WAGE_KEY, "prim_state", "tot_emp", *WORKERS_OF_40, "source_file", "sheet_row", "loaded_at")
    return pooled_percentiles(latest_versions(needed))


_TEXTS_SQL = ", ".join(f"{clean_text_sql(f'lower({c})')} AS {c}" for c in [*WAGE_KEY, "prim_state"])
_PAY_SQL = ", ".join(f"CASE WHEN {trim_sql(c)} = '{TOP_CODE}' THEN CAST('NaN' AS DOUBLE) ELSE {parse_number_sql(c)} END AS {c}" for c in WORKERS_OF_40)
_SHARES_SQL = " UNION ALL ".join(f"SELECT occ_code, prim_state, {c} AS wage, emp * {n} AS share FROM usable" for c, n in WORKERS_OF_40.items())
_PERCENTILES_SQL = ", ".join(f"min(CASE WHEN covered >= {n} * total / 40 AND NOT isnan(wage) THEN wage END) AS {c}" for c, n in COVERED_OF_40.items())

# Reference SQL (DuckDB) for the pooled percentiles.
POOLED_WAGE_PERCENTILES_SQL = f"""
WITH cleaned AS (SELECT {_TEXTS_SQL}, {_PAY_SQL}, CAST({parse_number_sql('tot_emp')} AS DECIMAL(28, 4)) AS emp, source_file, sheet_row, loaded_at FROM wage_estimates),
latest AS (SELECT * FROM cleaned WHERE occ_code IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {', '.join(WAGE_KEY)} ORDER BY loaded_at DESC, source_file DESC, sheet_row DESC) = 1),
usable AS (SELECT * FROM latest WHERE prim_state IS NOT NULL AND emp > 0 AND {' AND '.join(f'{c} IS NOT NULL' for c in WORKERS_OF_40)}),
shares AS ({_SHARES_SQL}),
running AS (SELECT *, sum(share) OVER (PARTITION BY occ_code, prim_state ORDER BY wage) AS covered, sum(share) OVER (PARTITION BY occ_code, prim_state) AS total FROM shares)
SELECT occ_code, prim_state, CAST(any_value(total) AS DOUBLE) / 40 AS workers, {_PERCENTILES_SQL}
FROM running GROUP BY occ_code, prim_state"""
