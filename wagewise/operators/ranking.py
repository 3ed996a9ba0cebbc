"""Ordering, ranks and top-k.

Ranked reports expose a ``rank`` column so their order survives any later
shuffle. Descending sorts put NULLs last and break ties by key ascending.
Top-k uses ``orderBy().limit()``, which Spark plans as a per-partition top-k
followed by one small merge (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on several keys, NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def measure_order(measure: str, tie_keys: Sequence[str]) -> list[Column]:
    """Descending on the measure with NULLs last, ties by the keys ascending."""
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in tie_keys]]


def sort_by_measure(df: DataFrame, measure: str, tie_keys: Sequence[str]) -> DataFrame:
    """Descending sort on an aggregate, missing last, ties by key."""
    return df.orderBy(*measure_order(measure, tie_keys))


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in the given order.

    Uses a window without partitions, so it is only for inputs whose size is
    bounded by a small domain (major groups, states) or by a preceding limit.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order with their rank; ties are cut by the order."""
    return rank_small(df.orderBy(*order).limit(k), order, name)


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    name: str = "rank") -> DataFrame:
    """Top ``k`` rows of every group, ranked.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
