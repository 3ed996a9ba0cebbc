"""Wage history: every version of each wage key with the period in which it was current.

A report made before a revision can be repeated by taking, for each key, the
version whose period holds the report's date. The history is derived from all landed
rows at once, so a file that lands late also corrects the periods before and after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagewise.plans.revisions import CLEANED_WAGE_ROWS_SQL, clean_wage_rows
from wagewise.schema import CURATED_WAGE_COLUMNS, WAGE_KEY
from wagewise.sources.catalog import ensure_namespace, write_table
from wagewise.sources.tables import read_wages

HISTORY_TABLE = "curated.wage_history"
_VALUES = [c for c in CURATED_WAGE_COLUMNS if c not in WAGE_KEY]
HISTORY_COLUMNS = [*WAGE_KEY, "version", *_VALUES, "valid_from", "valid_to"]


def wage_history(cleaned: DataFrame) -> DataFrame:
    """One row per version of each key, from cleaned landed rows (see ``clean_wage_rows``).

    Of several rows of a key that landed at one time, the one with the greatest
    file name, then sheet row, counts. Landings that change nothing extend the version before them.
    """
    best = F.max(F.struct("source_file", "sheet_row", F.struct(*_VALUES).alias("values"))).alias("best")
    # Dealt by key at once, so that the rows move a single time for all steps.
    landings = cleaned.where(F.col("occ_code").isNotNull()).repartition(*WAGE_KEY).groupBy(*WAGE_KEY, "loaded_at").agg(best)
    in_order = Window.partitionBy(*WAGE_KEY).orderBy("loaded_at")
    # The first landing has none before it, and a struct never equals NULL.
    changed = landings.select(*WAGE_KEY, F.col("loaded_at").alias("valid_from"), F.col("best.values").alias("values"),
                              F.lag("best.values").over(in_order).eqNullSafe(F.col("best.values")).alias("same")).where(~F.col("same"))
    by_start = Window.partitionBy(*WAGE_KEY).orderBy("valid_from")
    numbered = changed.withColumns({"version": F.row_number().over(by_start), "valid_to": F.lead("valid_from").over(by_start)})
    return numbered.select(*WAGE_KEY, "version", "values.*", "valid_from", "valid_to")


def run_wage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table from all landed wage rows of a data folder; returns its rows."""
    ensure_namespace(spark, "curated")
    write_table(wage_history(clean_wage_rows(read_wages(spark, data_dir))), HISTORY_TABLE)
    return spark.table(HISTORY_TABLE)


_KEY_SQL, _VALUES_SQL = ", ".join(WAGE_KEY), ", ".join(_VALUES)

# Reference SQL (DuckDB) for the wage history.
WAGE_HISTORY_SQL = f"""
WITH cleaned AS ({CLEANED_WAGE_ROWS_SQL}),
landed AS (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}, loaded_at ORDER BY source_file DESC, sheet_row DESC) AS n
           FROM cleaned WHERE occ_code IS NOT NULL),
marked AS (SELECT *, ROW({_VALUES_SQL}) IS DISTINCT FROM lag(ROW({_VALUES_SQL})) OVER w OR lag(loaded_at) OVER w IS NULL AS changed
           FROM landed WHERE n = 1 WINDOW w AS (PARTITION BY {_KEY_SQL} ORDER BY loaded_at))
SELECT {_KEY_SQL}, CAST(row_number() OVER v AS INT) AS version, {_VALUES_SQL},
       loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to
FROM marked WHERE changed WINDOW v AS (PARTITION BY {_KEY_SQL} ORDER BY loaded_at)"""
