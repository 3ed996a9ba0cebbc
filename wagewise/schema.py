"""Column lists and names of the landed, raw and curated tables."""

from __future__ import annotations

# Landed table names, one Parquet table each in a data folder.
WAGE_TABLE = "wage_estimates"
SKILL_TABLE = "skill_ratings"
LANDED_FILES_TABLE = "landed_files"

# Wage measures parsed to double in the curated layer, in curated column order.
WAGE_MEASURES = [
    "tot_emp", "jobs_1000", "mean_prse", "emp_prse",
    "a_mean", "a_median", "a_pct10", "a_pct25", "a_pct75", "a_pct90",
    "h_mean", "h_median", "h_pct10", "h_pct25", "h_pct75", "h_pct90",
    "pct_total", "pct_rpt",
]

# The 23 curated wage columns, in order.
CURATED_WAGE_COLUMNS = [
    "occ_code", "occ_title", "prim_state", "tot_emp", "jobs_1000", "mean_prse", "emp_prse",
    "a_mean", "a_median", "a_pct10", "a_pct25", "a_pct75", "a_pct90",
    "h_mean", "h_median", "h_pct10", "h_pct25", "h_pct75", "h_pct90",
    "annual", "hourly", "pct_total", "pct_rpt",
]

# Wage key: area, industry, ownership, occupation.
WAGE_KEY = ["area", "naics", "own_code", "occ_code"]

# Skill key: child code, skill, scale.
SKILL_KEY = ["onet_soc_code", "element_id", "scale_id"]

# The 32 wage-sheet columns as they are named after header normalisation.
WAGE_SHEET_COLUMNS = [
    "area", "area_title", "area_type", "prim_state", "naics", "naics_title", "i_group",
    "own_code", "occ_code", "occ_title", "o_group", "tot_emp", "emp_prse", "jobs_1000",
    "loc_quotient", "pct_total", "pct_rpt", "h_mean", "a_mean", "mean_prse",
    "h_pct10", "h_pct25", "h_median", "h_pct75", "h_pct90",
    "a_pct10", "a_pct25", "a_median", "a_pct75", "a_pct90", "annual", "hourly",
]

# The 14 skill-sheet columns as they are named after header normalisation.
SKILL_SHEET_COLUMNS = [
    "onet_soc_code", "title", "element_id", "element_name", "scale_id", "data_value", "n",
    "standard_error", "lower_ci_bound", "upper_ci_bound", "recommend_suppress",
    "not_relevant", "date", "domain_source",
]

# Text columns of the wage rows used for title statistics.
TITLE_COLUMNS = ["area_title", "naics_title", "occ_title"]

# Categorical wage columns compared pairwise for association.
CATEGORICAL_WAGE_COLUMNS = ["area_type", "prim_state", "i_group", "own_code", "o_group", "annual", "hourly"]

# Skill rename map: unknown names in the map are ignored.
SKILL_RENAME_MAP = {
    "onet_soc_code": "soc_code",
    "title": "occupation_title",
    "element_name": "skill_name",
}

# Wage means carried by the parent metrics attached to skill rows.
PARENT_METRIC_MEASURES = [
    "tot_emp", "jobs_1000", "mean_prse",
    "a_mean", "a_median", "a_pct10", "a_pct25", "a_pct75", "a_pct90",
    "h_mean", "h_median", "h_pct10", "h_pct25", "h_pct75", "h_pct90",
]

# Output names of the per-state parent averages (measure -> output column).
STATE_AVERAGE_NAMES = {
    "tot_emp": "total_employment_avg",
    "jobs_1000": "num_jobs_per_1000_avg",
    "mean_prse": "mean_prse_avg",
    "pct_total": "pct_total_avg",
    "pct_rpt": "pct_rpt_avg",
    "a_mean": "annual_mean_wage_avg",
    "a_median": "annual_median_wage_avg",
    "a_pct10": "a_pct10_avg",
    "a_pct25": "a_pct25_avg",
    "a_pct75": "a_pct75_avg",
    "a_pct90": "a_pct90_avg",
    "h_mean": "hourly_wage_avg",
    "h_median": "hourly_median_wage_avg",
    "h_pct10": "h_pct10_avg",
    "h_pct25": "h_pct25_avg",
    "h_pct75": "h_pct75_avg",
    "h_pct90": "h_pct90_avg",
}

# Default slice of the single-state views.
DEFAULT_STATE = "md"
DEFAULT_SCALE = "im"
