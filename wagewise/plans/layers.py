"""Raw and curated layers: the DataFrame transforms behind each layer table.

* raw wages / raw skills: landed rows with every text value lower-cased.
* curated wages: 23 chosen columns, text trimmed, blanks NULL, 18 measures parsed.
* curated skills: raw skill rows with text trimmed and blanks NULL.

Writing the layers to the catalog lives in :mod:`wagewise.plans.refresh`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.functions.numbers import parse_number
from wagewise.functions.text import clean_text
from wagewise.operators.cleaning import clean_strings, lowercase_values, select_fields
from wagewise.schema import CURATED_WAGE_COLUMNS, WAGE_MEASURES
from wagewise.sources.tables import read_skills, read_wages


def raw_layer(df: DataFrame) -> DataFrame:
    """Landed rows with every string value lower-cased; nothing else changes."""
    return lowercase_values(df)


def curate_wage_frame(raw_wages: DataFrame, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Curated wage columns from raw wage rows (which must already be lower-cased).

    Fails when a selected column is missing. Text is trimmed of outer Unicode
    whitespace and blanks become NULL; measures follow the number rule.
    ``keep_text`` appends further text columns, cleaned the same way.
    """
    columns = [*CURATED_WAGE_COLUMNS, *keep_text]
    selected = select_fields(raw_wages, columns)
    measures = set(WAGE_MEASURES)
    return selected.select(*[
        (parse_number(F.col(c)) if c in measures else clean_text(F.col(c))).alias(c)
        for c in columns
    ])


def curate_skill_frame(raw_skills: DataFrame) -> DataFrame:
    """Curated skill rows: every text cell trimmed, blanks NULL, other types unchanged."""
    return clean_strings(raw_skills)


def curated_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated wages straight from the landed wage table."""
    return curate_wage_frame(raw_layer(read_wages(spark, data_dir)))


def raw_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw skills (lower-cased, not trimmed), the skill input of the linked views."""
    return raw_layer(read_skills(spark, data_dir))
