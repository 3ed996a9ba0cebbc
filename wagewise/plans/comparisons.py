"""Like-for-like comparisons: what codes and skills add to wages, and which occupations are alike.

* ``like_for_like_wage_levels``: the pay effect of each occupation, area, industry and ownership, with the other three alike.
* ``skill_pay_factors``: how much more occupations pay for each further point of a skill's importance.
* ``related_occupations``: the occupations with the most similar skill ratings, and how their wages compare.
* ``career_paths``: the best-paid occupation within reach through moves between similar occupations that each raise pay.
* ``complete_occupation_wages``: a wage for every rated occupation, from similar ones where none is published.
* ``state_skill_demand``: how important each skill is to the workforce of each state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagewise.functions.codes import parent_code
from wagewise.functions.numbers import safe_divide
from wagewise.operators.aggregates import exact_mean, exact_sum
from wagewise.operators.models import level_effects, variable_effects
from wagewise.operators.neighbours import nearest
from wagewise.operators.paths import best_reachable
from wagewise.plans.industries import NATIONAL
from wagewise.plans.layers import curate_skill_frame, curated_wages, raw_skills
from wagewise.plans.revisions import UPSERT_WAGE_REVISIONS_SQL, current_wages
from wagewise.plans.sql_common import CURATED_SKILLS_SQL
from wagewise.schema import DEFAULT_SCALE, WAGE_KEY
from wagewise.session import checkpointed

_CHILD = r"^[0-9]{2}-[0-9]{4}\.[0-9]{2}\z"


def occupation_wages(curated: DataFrame) -> DataFrame:
    """(occ_code, wage): the employment-weighted annual wage over the rows that have both a wage and employment."""
    both = curated.where("occ_code IS NOT NULL AND a_mean IS NOT NULL AND tot_emp IS NOT NULL")
    wage = safe_divide(exact_sum(F.col("a_mean") * F.col("tot_emp")), exact_sum(F.col("tot_emp")))
    return both.groupBy("occ_code").agg(wage.alias("wage"))


def importance_ratings(skills: DataFrame) -> DataFrame:
    """The curated skill rows that rate a skill's importance."""
    return skills.where((F.col("scale_id") == DEFAULT_SCALE) & F.col("element_id").isNotNull() & F.col("data_value").isNotNull())


def mean_ratings(rows: DataFrame, code: str) -> DataFrame:
    """(code, element_id, rating): the mean rating of each skill per code."""
    return rows.where(F.col(code).isNotNull()).groupBy(F.col(code).alias("code"), "element_id").agg(exact_mean(F.col("data_value")).alias("rating"))


def ratings_by(rows: DataFrame, code: str) -> DataFrame:
    """(code, ratings): the mean ratings of each code as a map, which has as many entries as there are skills."""
    return mean_ratings(rows, code).groupBy("code").agg(F.map_from_entries(F.collect_list(F.struct("element_id", "rating"))).alias("ratings"))


def like_for_like_wage_levels(latest: DataFrame) -> DataFrame:
    """The pay factor of every occupation, area, industry and ownership code, from the latest version of every wage key."""
    rows = latest.where("a_mean > 0").dropna(subset=WAGE_KEY).select(*WAGE_KEY, F.log("a_mean").alias("pay"))
    return level_effects(rows, WAGE_KEY, "pay").select("factor", "code", "rows", F.exp("effect").alias("pay_factor"))


def skill_pay_factors(curated: DataFrame, skills: DataFrame) -> DataFrame:
    """The pay factor of one further point of each skill's importance, from curated wages and skills."""
    rated = importance_ratings(skills).withColumn("parent", parent_code(F.col("onet_soc_code")))
    ratings = ratings_by(rated, "parent").join(occupation_wages(curated).where("wage > 0"), F.col("code") == F.col("occ_code"))
    named = rated.groupBy("element_id").agg(F.min("element_name").alias("element_name"))
    held = ratings.select(F.explode(F.map_keys("ratings")).alias("element_id")).groupBy("element_id").agg(F.count("*").alias("occupations"))
    effects = variable_effects(ratings.select(F.log("wage").alias("value"), "ratings")).withColumnRenamed("variable", "element_id")
    return effects.join(held, "element_id").join(named, "element_id").select("element_id", "element_name", "occupations", F.exp("effect").alias("pay_factor"))


def related_occupations(curated: DataFrame, skills: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` occupations most similar to each detailed occupation in skills, with their wage over its own."""
    rated = importance_ratings(skills).where(F.col("onet_soc_code").rlike(_CHILD))
    near = nearest(ratings_by(rated, "onet_soc_code"), k)
    wages = occupation_wages(curated).where("wage > 0")
    own, other = (wages.select(F.col("occ_code").alias(f"{side}_parent"), F.col("wage").alias(f"{side}_wage")) for side in ("own", "other"))
    joined = near.join(own, parent_code(F.col("code")) == F.col("own_parent"), "left").join(other, parent_code(F.col("related")) == F.col("other_parent"), "left")
    return joined.select(F.col("code").alias("onet_soc_code"), F.col("related").alias("related_code"), "rank", "distance",
                         F.col("shared").alias("shared_skills"), (F.col("other_wage") / F.col("own_wage")).alias("wage_ratio"))


def career_paths(curated: DataFrame, skills: DataFrame) -> DataFrame:
    """The best-paid occupation that each occupation can reach through its related ones, each move raising the wage."""
    related = checkpointed(related_occupations(curated, skills).select(F.col("onet_soc_code").alias("code"), F.col("related_code").alias("next")))
    codes = related.select("code").union(related.select("next")).distinct()
    wages = checkpointed(codes.join(occupation_wages(curated).where("wage > 0"), parent_code(F.col("code")) == F.col("occ_code")).select("code", F.col("wage").alias("value")))
    following = wages.select(F.col("code").alias("next"), F.col("value").alias("next_value"))
    moves = related.join(wages, "code").join(following, "next").where("next_value > value")
    found = best_reachable(moves, wages).withColumnRenamed("value", "best_value").join(wages, "code")
    return found.select(F.col("code").alias("onet_soc_code"), F.col("best").alias("best_code"), "moves",
                        (F.col("best_value") / F.col("value")).alias("wage_ratio"), "path")


def complete_occupation_wages(curated: DataFrame, skills: DataFrame, donors: int = 10) -> DataFrame:
    """Every rated occupation with its wage, or else the mean wage of the ``donors`` most similar occupations that have one."""
    ratings = ratings_by(importance_ratings(skills).where(F.col("onet_soc_code").rlike(_CHILD)), "onet_soc_code")
    wages = occupation_wages(curated).where("wage > 0")
    valued = checkpointed(ratings.join(wages, parent_code(F.col("code")) == F.col("occ_code"), "left").select("code", "ratings", "wage"))
    missing, paid = valued.where("wage IS NULL"), valued.where("wage IS NOT NULL")
    near = nearest(missing, donors, among=paid).join(paid.select(F.col("code").alias("related"), "wage"), "related")
    means = near.groupBy("code").agg(exact_mean(F.col("wage")).alias("estimate"), F.count("*").alias("donors"))
    return valued.join(means, "code", "left").select(F.col("code").alias("onet_soc_code"), F.coalesce("wage", "estimate").alias("annual_wage"),
                                                     F.col("wage").isNull().alias("estimated"), F.coalesce("donors", F.lit(0)).cast("long").alias("donors"))


def state_skill_demand(latest: DataFrame, skills: DataFrame) -> DataFrame:
    """The mean importance of each skill to the workers of each state and of all states, weighted by employment."""
    rated = importance_ratings(skills).withColumn("parent", parent_code(F.col("onet_soc_code")))
    workers = latest.where((F.col("tot_emp") > 0) & (F.col("prim_state") != NATIONAL)).groupBy("prim_state", "occ_code").agg(exact_sum(F.col("tot_emp")).alias("workers"))
    joined = workers.join(mean_ratings(rated, "parent"), F.col("occ_code") == F.col("code"))
    states = joined.groupBy("prim_state", "element_id").agg(F.sum("workers").alias("workers"), F.sum(F.col("rating") * F.col("workers")).alias("weighted"))
    everywhere = Window.partitionBy("element_id")
    named = rated.groupBy("element_id").agg(F.min("element_name").alias("element_name"))
    compared = states.withColumn("all_states_importance", F.sum("weighted").over(everywhere) / F.sum("workers").over(everywhere))
    return compared.join(named, "element_id").select("prim_state", "element_id", "element_name", "workers", (F.col("weighted") / F.col("workers")).alias("importance"),
                                                     "all_states_importance")


def _curated_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_skill_frame(raw_skills(spark, data_dir))


def run_like_for_like_wage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay factors of all wage key codes over a data folder."""
    return like_for_like_wage_levels(current_wages(spark, data_dir, "a_mean"))


def run_skill_pay_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay factors of all skills over a data folder."""
    return skill_pay_factors(curated_wages(spark, data_dir), _curated_skills(spark, data_dir))


def run_related_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar occupations of each detailed occupation over a data folder."""
    return related_occupations(curated_wages(spark, data_dir), _curated_skills(spark, data_dir))


def run_career_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best career path of each occupation over a data folder."""
    return career_paths(curated_wages(spark, data_dir), _curated_skills(spark, data_dir))


def run_complete_occupation_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wage for every rated occupation over a data folder."""
    return complete_occupation_wages(curated_wages(spark, data_dir), _curated_skills(spark, data_dir))


def run_state_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill demand of all states over a data folder."""
    return state_skill_demand(current_wages(spark, data_dir, "prim_state", "tot_emp"), _curated_skills(spark, data_dir))


# Reference SQL (DuckDB) for the skill demand of states.
STATE_SKILL_DEMAND_SQL = f"""
WITH latest AS ({UPSERT_WAGE_REVISIONS_SQL}),
rated AS (SELECT * FROM ({CURATED_SKILLS_SQL}) WHERE scale_id = '{DEFAULT_SCALE}' AND element_id IS NOT NULL AND data_value IS NOT NULL),
means AS (SELECT split_part(onet_soc_code, '.', 1) AS code, element_id, avg(data_value) AS rating FROM rated GROUP BY ALL),
rows AS (SELECT * FROM latest JOIN means ON code = occ_code WHERE tot_emp > 0 AND prim_state != '{NATIONAL}')
SELECT prim_state, r.element_id, any_value(n.name) AS element_name, sum(tot_emp) AS workers, sum(rating * tot_emp) / sum(tot_emp) AS importance,
       any_value(a.importance) AS all_states_importance
FROM rows r JOIN (SELECT element_id, min(element_name) AS name FROM rated GROUP BY ALL) n USING (element_id)
JOIN (SELECT element_id, sum(rating * tot_emp) / sum(tot_emp) AS importance FROM rows GROUP BY ALL) a USING (element_id)
GROUP BY prim_state, r.element_id"""
