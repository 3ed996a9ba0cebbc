"""Star schema of the wages: current facts, and one row per occupation, area and industry code.

Landed files spell the titles of a code in several ways. Reports that group by
code and title would then split it, so each code gets the title that most of its rows carry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.functions.text import clean_text
from wagewise.operators.cleaning import EmptyInputError
from wagewise.plans.revisions import clean_wage_rows, latest_versions
from wagewise.plans.sql_common import clean_text_sql
from wagewise.session import checkpointed
from wagewise.sources.catalog import ensure_namespace, write_table
from wagewise.sources.tables import read_wages

NAMESPACE = "star"
FACTS_TABLE = f"{NAMESPACE}.wage_facts"
# Each dimension's code column, with its title column and table.
DIMENSIONS = {
    "occ_code": ("occ_title", f"{NAMESPACE}.occupations"),
    "area": ("area_title", f"{NAMESPACE}.areas"),
    "naics": ("naics_title", f"{NAMESPACE}.industries"),
}


def code_titles(landed: DataFrame) -> DataFrame:
    """(dimension, code, title, titles, rows) for every code of the landed wage rows; copies of a row count once.

    ``title`` is the code's most common title, the smallest of equally common ones, or NULL if no row has any.
    """
    texts = [c for code, (title, _) in DIMENSIONS.items() for c in (code, title)]
    rows = landed.select("source_file", "sheet_row", *[clean_text(F.lower(F.col(c))).alias(c) for c in texts]).distinct()
    entries = F.array(*[F.struct(F.lit(code).alias("dimension"), F.col(code).alias("code"), F.col(title).alias("title"))
                        for code, (title, _) in DIMENSIONS.items()])
    counted = rows.select(F.explode(entries).alias("e")).select("e.*").where("code IS NOT NULL") \
        .groupBy("dimension", "code", "title").agg(F.count("*").alias("rows"))
    commonest = F.min(F.when(F.col("title").isNotNull(), F.struct(-F.col("rows"), F.col("title"))))
    return counted.groupBy("dimension", "code").agg(commonest["title"].alias("title"), F.count("title").alias("titles"), F.sum("rows").alias("rows"))


def run_build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and the three tables of codes from a data folder, replacing them; returns the rows of the latter."""
    landed = read_wages(spark, data_dir)
    ensure_namespace(spark, NAMESPACE)
    coded = clean_wage_rows(landed).where(F.col("occ_code").isNotNull())
    # Looking for a first fact would move the keys of all rows.
    if coded.isEmpty():
        raise EmptyInputError(f"table {FACTS_TABLE} would be empty; nothing to load")
    write_table(latest_versions(coded).drop("occ_title"), FACTS_TABLE, require_rows=False)
    codes = checkpointed(code_titles(landed))
    for dimension, (_, table) in DIMENSIONS.items():
        write_table(codes.where(F.col("dimension") == dimension).drop("dimension"), table, require_rows=False)
    return reduce(DataFrame.unionByName, [spark.table(table).select(F.lit(dimension).alias("dimension"), "*") for dimension, (_, table) in DIMENSIONS.items()])


_ENTRIES_SQL = " UNION ALL ".join(
    f"SELECT '{code}' AS dimension, {clean_text_sql(f'lower({code})')} AS code, {clean_text_sql(f'lower({title})')} AS title FROM landed"
    for code, (title, _) in DIMENSIONS.items())

# Reference SQL (DuckDB) for the rows of the three tables of codes.
CODE_TITLES_SQL = f"""
WITH landed AS (SELECT DISTINCT ON (source_file, sheet_row) * FROM wage_estimates),
entries AS ({_ENTRIES_SQL}),
counted AS (SELECT dimension, code, title, count(*) AS n FROM entries WHERE code IS NOT NULL GROUP BY ALL)
SELECT dimension, code, first(title ORDER BY title IS NULL, n DESC, title) AS title, count(title) AS titles, CAST(sum(n) AS BIGINT) AS rows
FROM counted GROUP BY dimension, code"""
