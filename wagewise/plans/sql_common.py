"""SQL building blocks (DuckDB dialect) stating the layers declaratively.

They restate, independently of the DataFrame code, what the raw and curated
layers hold, and are composed into the reference SQL of each analysis so
tests can compare a DataFrame job with an independent engine over the same
Parquet tables (registered as views under their table names).
"""

from __future__ import annotations

from wagewise.functions.text import UNICODE_WHITESPACE
from wagewise.schema import CURATED_WAGE_COLUMNS, WAGE_MEASURES

# The whitespace set as a SQL expression of chr() calls.
WHITESPACE_SQL = " || ".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE)

# Number rule for a full-string match.
NUMBER_REGEX_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE_SQL})"


def clean_text_sql(expr: str) -> str:
    return f"nullif({trim_sql(expr)}, '')"


def parse_number_sql(expr: str) -> str:
    t = trim_sql(expr)
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_REGEX_SQL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def round2_sql(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), 2) AS DOUBLE)"


def _curated_column(c: str) -> str:
    if c in WAGE_MEASURES:
        return f"{parse_number_sql(f'lower({c})')} AS {c}"
    return f"{clean_text_sql(f'lower({c})')} AS {c}"


# Curated wages: 23 columns, text lower-cased and trimmed, blanks NULL, 18 measures parsed.
CURATED_WAGES_SQL = "SELECT " + ",\n       ".join(_curated_column(c) for c in CURATED_WAGE_COLUMNS) + \
    "\nFROM wage_estimates"

# Raw skills: text lower-cased, nothing trimmed.
RAW_SKILLS_SQL = """SELECT lower(onet_soc_code) AS onet_soc_code, lower(title) AS title,
       lower(element_id) AS element_id, lower(element_name) AS element_name,
       lower(scale_id) AS scale_id, data_value, n, standard_error, lower_ci_bound,
       upper_ci_bound, lower(recommend_suppress) AS recommend_suppress,
       lower(not_relevant) AS not_relevant, lower(rating_date) AS rating_date,
       lower(domain_source) AS domain_source, lower(source_file) AS source_file, loaded_at
FROM skill_ratings"""

# Distinct child codes with their parent code (text before the first dot).
CHILDREN_SQL = """SELECT DISTINCT split_part(onet_soc_code, '.', 1) AS occ_code, onet_soc_code
FROM raw_skills"""


def with_layers(body: str) -> str:
    """Prefix a query with the curated-wage, raw-skill and child-code CTEs."""
    return (f"WITH curated AS ({CURATED_WAGES_SQL}),\n"
            f"raw_skills AS ({RAW_SKILLS_SQL}),\n"
            f"children AS ({CHILDREN_SQL})\n{body}")


def _lower_strings_sql(table: str, columns: list[tuple[str, str]], clean: bool) -> str:
    out = []
    for name, kind in columns:
        if kind == "string":
            out.append(f"{clean_text_sql(f'lower({name})') if clean else f'lower({name})'} AS {name}")
        else:
            out.append(name)
    return "SELECT " + ", ".join(out) + f" FROM {table}"


# Landed column names and types, in table order.
WAGE_TABLE_COLUMNS = [("source_file", "string"), ("sheet_row", "int"), ("loaded_at", "timestamp")] + [
    (c, "string") for c in (
        "area", "area_title", "area_type", "prim_state", "naics", "naics_title", "i_group", "own_code",
        "occ_code", "occ_title", "o_group", "tot_emp", "emp_prse", "jobs_1000", "loc_quotient", "pct_total",
        "pct_rpt", "h_mean", "a_mean", "mean_prse", "h_pct10", "h_pct25", "h_median", "h_pct75", "h_pct90",
        "a_pct10", "a_pct25", "a_median", "a_pct75", "a_pct90", "annual", "hourly")]
SKILL_TABLE_COLUMNS = [
    ("onet_soc_code", "string"), ("title", "string"), ("element_id", "string"), ("element_name", "string"),
    ("scale_id", "string"), ("data_value", "double"), ("n", "int"), ("standard_error", "double"),
    ("lower_ci_bound", "double"), ("upper_ci_bound", "double"), ("recommend_suppress", "string"),
    ("not_relevant", "string"), ("rating_date", "string"), ("domain_source", "string"),
    ("source_file", "string"), ("loaded_at", "timestamp")]

# Raw layers: every text value lower-cased. Curated skills: also trimmed, blanks NULL.
RAW_WAGE_LAYER_SQL = _lower_strings_sql("wage_estimates", WAGE_TABLE_COLUMNS, clean=False)
RAW_SKILL_LAYER_SQL = _lower_strings_sql("skill_ratings", SKILL_TABLE_COLUMNS, clean=False)
CURATED_SKILLS_SQL = _lower_strings_sql("skill_ratings", SKILL_TABLE_COLUMNS, clean=True)
RENAMED_SKILLS_SQL = RAW_SKILL_LAYER_SQL.replace(
    "lower(onet_soc_code) AS onet_soc_code", "lower(onet_soc_code) AS soc_code").replace(
    "lower(title) AS title", "lower(title) AS occupation_title").replace(
    "lower(element_name) AS element_name", "lower(element_name) AS skill_name")
