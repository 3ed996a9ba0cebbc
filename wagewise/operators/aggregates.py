"""Aggregations: collapse to a grain, group totals and employment-weighted means.

All of them are plain ``groupBy().agg()`` calls, so Spark aggregates partially
on the map side before the shuffle: a hot occupation code costs one partial
row per map task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.functions.numbers import safe_divide

# Exact type for sums of measures and of measure-times-weight products.
SUM_DECIMAL = "decimal(38,10)"


def exact(col: Column) -> Column:
    """A measure as an exact decimal, recovering the decimal text it was parsed from.

    Numbers of 1e28 and more have no such decimal and count as missing.
    """
    return col.try_cast(SUM_DECIMAL)


def weighted_partials(value_columns: Sequence[str], weight: str = "tot_emp") -> list[Column]:
    """Aggregates from which weighted means are finished later (also across groups).

    For each value ``v``: ``{v}_wsum`` = sum(v * w) over rows having both,
    ``{v}_wden`` = sum(w) over rows having both (the matched divisor).
    Shared: ``w_sum`` = sum(w) over rows having w, ``w_count`` = count(w).
    Sums are exact decimals, so the result does not depend on row order.
    """
    w = exact(F.col(weight))
    out = [F.try_sum(w).alias("w_sum"), F.count(F.col(weight)).alias("w_count")]
    for v in value_columns:
        both = F.col(v).isNotNull() & F.col(weight).isNotNull()
        out.append(F.try_sum(F.try_multiply(exact(F.col(v)), w)).alias(f"{v}_wsum"))
        out.append(F.try_sum(F.when(both, w)).alias(f"{v}_wden"))
    return out


def finish_weighted_mean(numerator: Column, denominator: Column) -> Column:
    """sum(v*w) / sum(w); NULL when the divisor is zero or absent.

    The exact sums are divided in double precision; rounding later snaps the
    quotient to ten decimals first, so exact halves are still decided exactly.
    """
    return safe_divide(numerator.cast("double"), denominator.cast("double"))


def labelled_aggregate(rows: DataFrame, keys: Sequence[str], label: str, name: str,
                       sums: Mapping[str, Column] | None = None, counts: Mapping[str, Column] | None = None,
                       means: Mapping[str, Column] | None = None) -> DataFrame:
    """Group by ``keys``: the smallest ``label`` text plus sums, counts and means, in one scan.

    A text ``min`` in a large aggregation forces sort-based aggregation of
    every row. Instead the rows are first hash-aggregated at (keys, label)
    grain -- the label is a grouping key there, the buffers are sums and
    counts -- and that result, bounded by the label variants per key, is
    re-aggregated to the key grain, where the smallest label is taken.
    Means are carried as sum and count; an empty mean is NULL.
    """
    sums, counts, means = dict(sums or {}), dict(counts or {}), dict(means or {})
    first = [F.try_sum(e).alias(f"_s_{n}") for n, e in sums.items()]
    first += [F.count(e).alias(f"_c_{n}") for n, e in counts.items()]
    for n, e in means.items():
        first += [F.sum(e).alias(f"_ms_{n}"), F.count(e).alias(f"_mc_{n}")]
    fine = rows.groupBy(*keys, label).agg(*first)
    second = [F.min(label).alias(name)]
    second += [F.try_sum(f"_s_{n}").alias(n) for n in sums]
    second += [F.sum(f"_c_{n}").alias(n) for n in counts]
    second += [F.try_divide(F.sum(f"_ms_{n}"), F.sum(f"_mc_{n}")).alias(n) for n in means]
    return fine.groupBy(*keys).agg(*second)


def weighted_partial_parts(value_columns: Sequence[str], weight: str = "tot_emp") -> tuple[dict, dict]:
    """The sums and counts behind :func:`weighted_partials`, for :func:`labelled_aggregate`."""
    w = exact(F.col(weight))
    sums = {"w_sum": w}
    for v in value_columns:
        both = F.col(v).isNotNull() & F.col(weight).isNotNull()
        sums[f"{v}_wsum"] = F.try_multiply(exact(F.col(v)), w)
        sums[f"{v}_wden"] = F.when(both, w)
    return sums, {"w_count": F.col(weight)}


def ordered_concat(order: Column, value: Column, separator: str = ", ") -> Column:
    """Aggregate joining the values in ``order`` with ``separator``; NULL values are skipped.

    For small groups only (the collected list is held per group).
    """
    ordered = F.array_sort(F.collect_list(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v")))))
    return F.array_join(F.transform(ordered, lambda s: s["v"]), separator)


def exact_sum(col: Column) -> Column:
    """Sum taken on exact decimals, returned as double; a plain sum where a number has no exact decimal."""
    return F.when(F.count(exact(col)) == F.count(col), F.try_sum(exact(col)).cast("double")).otherwise(F.sum(col))


def exact_mean(col: Column) -> Column:
    """Mean taken on exact decimals, returned as double.

    Equal inputs give exactly equal means whatever their count, so ranks can
    break ties by key instead of by rounding noise.
    """
    return F.avg(exact(col)).cast("double")


def mean_by_key(df: DataFrame, key: Column | str, value: str, name: str = "avg_value") -> DataFrame:
    """Mean per stored or derived key; NULL keys drop, groups with a NULL mean stay."""
    k = F.col(key) if isinstance(key, str) else key
    keyed = df.select(k.alias("_key"), F.col(value).alias("_value")).where(F.col("_key").isNotNull())
    return keyed.groupBy("_key").agg(exact_mean(F.col("_value")).alias(name))
