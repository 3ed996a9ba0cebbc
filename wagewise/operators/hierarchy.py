"""Joins over the parent/child occupation code hierarchy.

Child skill codes (``NN-NNNN.NN``) belong to the parent wage code before the
first dot. The hierarchy has a fixed depth of two, so every link is an
equi-join on a derived key; no recursion is needed.

Both sides of these joins are aggregates or the distinct child codes, whose
sizes are bounded by the occupation taxonomy, not by the wage rows. The join
strategy is left to adaptive execution, which switches to a broadcast only
after measuring the side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.functions.codes import parent_code


def distinct_children(skills: DataFrame, code_column: str = "onet_soc_code",
                      parent_name: str = "occ_code") -> DataFrame:
    """One row per distinct child code with its parent code.

    Joining distinct children instead of skill rows keeps the fan-out to one
    row per child; repeating skill rows then changes no mean, min or max.
    """
    return (skills.select(F.col(code_column).alias("onet_soc_code"))
            .distinct()
            .select(parent_code(F.col("onet_soc_code")).alias(parent_name), "onet_soc_code"))


def join_parent_to_children(parents: DataFrame, children: DataFrame, key: str = "occ_code") -> DataFrame:
    """Fan parent rows out to their child codes; unmatched rows on either side drop."""
    return parents.join(children, on=key, how="inner")


def join_child_to_parent(children: DataFrame, parents: DataFrame, code_column: str = "onet_soc_code",
                         parent_key: str = "occ_code", keep_unmatched: bool = False) -> DataFrame:
    """Attach parent metrics to each child row through the derived parent code.

    ``keep_unmatched`` keeps child rows without a parent, with NULL parent columns.
    """
    keyed = children.withColumn("_parent_code", parent_code(F.col(code_column)))
    joined = keyed.join(parents, keyed["_parent_code"] == parents[parent_key],
                        "left" if keep_unmatched else "inner")
    return joined.drop("_parent_code")
