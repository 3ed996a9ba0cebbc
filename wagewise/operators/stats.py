"""Distributed exact order statistics: value positions, quantiles and rank correlation.

Exact quantiles and mid-ranks need, for every value, how many values of its
group are smaller. A window over a whole group would put every distinct value
of a column into one task, so positions are computed in two levels instead:

1. count each distinct value per group (map-side partial aggregation);
2. cut every group's distinct values into ``buckets`` ranges at approximate
   quantile splits, so each range holds about 1/buckets of the values;
3. bucket totals give each bucket's offset (a window over at most
   ``buckets`` rows per group), and a running sum inside each bucket gives
   the position within it.

Groups are measures or measure pairs, a number fixed by the caller, so the
per-group split arrays and bucket offsets that are broadcast are bounded by
``groups x buckets``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagewise.session import checkpointed, stored
from wagewise.sources.workbooks import ship_code_with_tasks

DEFAULT_BUCKETS = 256
# Ranks for so many different values take about 150 MB in each task at 18 columns.
MOST_VALUE_COUNTS = 1_000_000
# Rows that a task turns into arrays at once; 18 columns of them take about 30 MB.
ROWS_AT_ONCE = 200_000


def value_positions(counts: DataFrame, group: Sequence[str], value: str, count: str,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``below``: how many values of the group are smaller than this row's value.

    ``counts`` holds one row per (group, value) with its multiplicity in ``count``.
    """
    group = list(group)
    fractions = [i / buckets for i in range(1, buckets)]
    splits = counts.groupBy(*group).agg(F.percentile_approx(value, fractions, 10000).alias("_splits"))
    bucketed = counts.join(F.broadcast(splits), on=group) \
        .withColumn("_bucket", F.size(F.filter(F.col("_splits"), lambda s: s < F.col(value)))) \
        .drop("_splits")
    per_bucket = bucketed.groupBy(*group, "_bucket").agg(F.sum(count).alias("_bucket_rows"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group, "_bucket",
                                F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = bucketed.withColumn("_within", F.sum(count).over(inside) - F.col(count))
    return within.join(F.broadcast(offsets), on=[*group, "_bucket"]) \
        .withColumn("below", (F.col("_offset") + F.col("_within")).cast("long")) \
        .drop("_bucket", "_offset", "_within")


def exact_quantiles(long: DataFrame, group: str, value: str, probabilities: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Linear-interpolation quantiles at position (n-1)*p of each group's sorted non-NULL values.

    Returns one row per group with one column per name.
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    return quantiles_of_counts(counts, group, value, probabilities, names)


def quantiles_of_counts(counts: DataFrame, group: str, value: str, probabilities: Sequence[float], names: Sequence[str]) -> DataFrame:
    """The same quantiles from one row per group and non-NULL value, with its multiplicity in ``_n``."""
    positioned = value_positions(counts, [group], value, "_n")
    sizes = counts.groupBy(group).agg(F.sum("_n").alias("_size"))
    probs = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p"))
                      for name, p in zip(names, probabilities)])
    targets = sizes.select(group, F.explode(probs).alias("q"), "_size") \
        .select(group, F.col("q.name").alias("name"),
                ((F.col("_size") - 1) * F.col("q.p")).alias("pos")) \
        .select(group, "name", "pos", F.floor("pos").cast("long").alias("lo"),
                F.ceil("pos").cast("long").alias("hi"))
    ends = targets.select(group, "name", "pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("r")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("r")))).alias("t")) \
        .select(group, "name", "pos", F.col("t.end").alias("end"), F.col("t.r").alias("r"))
    hit = positioned.join(F.broadcast(ends), on=group) \
        .where((F.col("r") >= F.col("below")) & (F.col("r") < F.col("below") + F.col("_n")))
    per_name = hit.groupBy(group, "name").agg(
        F.first("pos").alias("pos"),
        F.max(F.when(F.col("end") == "lo", F.col(value))).alias("v_lo"),
        F.max(F.when(F.col("end") == "hi", F.col(value))).alias("v_hi"),
    )
    interpolated = per_name.select(
        group, "name",
        (F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"))
    return interpolated.groupBy(group).pivot("name", list(names)).agg(F.first("q"))


def pearson_from_sums(n, sxy, sxx, syy):
    """Pearson correlation from co-moment sums; NULL when n < 2 or a variance is zero."""
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, F.try_divide(sxy, F.sqrt(sxx * syy)))


def pairwise_pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered column pair over rows where both are non-NULL.

    Each task sums its rows' deviations from its own means, for all pairs at once;
    the sums of the tasks are then moved to the common means, so the data is read once. A column varies within a
    pair's rows if its smallest and largest values there differ; variation of less than about a
    ten-millionth of their distance to the column's mean gives only two or three right digits.
    """
    ship_code_with_tasks()
    cols = list(columns)
    first, second = np.triu_indices(len(cols), 1)
    names = ["n", "mx", "my", "sxx", "syy", "sxy", "lo_x", "lo_y", "hi_x", "hi_y"]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, there in _chunks(batches):
            held = there.astype(float)
            with np.errstate(all="ignore"):
                centre = (numbers.sum(axis=1) / np.maximum(held.sum(axis=1), 1))[:, None]
                moved = np.where(there, numbers - centre, 0)
                n, sums = held @ held.T, moved @ held.T
                off = sums / np.maximum(n, 1)
                squares, products = (moved ** 2) @ held.T - sums * off, moved @ moved.T - sums * off.T
                # NaN counts as the largest number.
                ordered = np.nan_to_num(numbers, nan=np.inf, posinf=np.finfo(float).max, neginf=np.finfo(float).min)
                low, high = np.where(there, ordered, np.inf), np.where(there, ordered, -np.inf)
                lows, highs = (np.stack([f(ends[:, rows], axis=1, initial=start) for rows in there], axis=1) for f, ends, start in ((np.min, low, np.inf), (np.max, high, -np.inf)))
                means = centre + off
            both = [n, means, means.T, squares, squares.T, products, lows, lows.T, highs, highs.T]
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), *[pa.array(m[first, second]) for m in both]], names=["i", "j", *names])

    parts = checkpointed(df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(
        moments, ", ".join(["i long", "j long", *[f"{n} double" for n in names]])).where("n > 0"))
    means = parts.groupBy("i", "j").agg(*[(F.sum(F.col("n") * F.col(m)) / F.sum("n")).alias(f"all_{m}") for m in ("mx", "my")])
    dx, dy = F.col("mx") - F.col("all_mx"), F.col("my") - F.col("all_my")
    sums = parts.join(F.broadcast(means), ["i", "j"]).groupBy("i", "j").agg(
        F.sum("n").cast("long").alias("n"), F.sum(F.col("sxy") + F.col("n") * dx * dy).alias("sxy"),
        *[F.when(F.max(f"hi_{side}") > F.min(f"lo_{side}"), F.sum(F.col(f"s{side}{side}") + F.col("n") * d * d)).otherwise(0.0).alias(f"s{side}{side}")
          for side, d in (("x", dx), ("y", dy))])
    every_pair = [(int(i), int(j), cols[i], cols[j]) for i, j in zip(first, second)]
    known = df.sparkSession.createDataFrame(every_pair, "i long, j long, column_a string, column_b string")
    count = F.coalesce(F.col("n"), F.lit(0))
    pearson = pearson_from_sums(count, F.col("sxy"), F.col("sxx"), F.col("syy"))
    return known.join(F.broadcast(sums), ["i", "j"], "left").select(
        "column_a", "column_b", count.alias("n"),
        F.when(pearson.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))).alias("pearson"))


def pair_long(df: DataFrame, columns: Sequence[str], cast: str | None = None) -> DataFrame:
    """(column_a, column_b, a, b) for every unordered column pair and row where both are non-NULL."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]

    def val(c):
        return F.col(c).cast(cast) if cast else F.col(c)

    structs = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                 val(a).alias("a"), val(b).alias("b")) for a, b in pairs])
    return df.select(F.explode(structs).alias("p")).select("p.*") \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers (column by row, 0 where NULL) and whether they are there, for up to about ``ROWS_AT_ONCE`` rows at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            yield _matrix(held)
            held = []
    if held:
        yield _matrix(held)


def _matrix(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    columns = pa.Table.from_batches(batches).columns
    return (np.stack([c.fill_null(0).to_numpy() for c in columns]), np.stack([c.is_valid().to_numpy() for c in columns]))


def number_counts(df: DataFrame, columns: Sequence[str], beside: bool = False) -> DataFrame:
    """(column, value, n): how often every number occurs in each column, given by its place; NULL has a row too.

    ``beside`` adds ``n0``, ``n1`` and so on: how many of these rows have a number in the first, second ... column.
    Tasks count their own rows first, so only different numbers are exchanged.
    """
    ship_code_with_tasks()
    names = ["n", *[f"n{j}" for j in range(len(columns) if beside else 0)]]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, there in _chunks(batches):
            for i, own in enumerate(there):
                values, place, n = np.unique(numbers[i][own], return_inverse=True, return_counts=True)
                counts = [n, *[np.bincount(place[there[j][own]], minlength=len(values)) for j in range(len(names) - 1)]]
                missing = len(own) - int(n.sum())
                if missing:
                    values, counts = np.append(values, 0), [np.append(c, m) for c, m in zip(counts, [missing, *[0] * (len(names) - 1)])]
                is_null = np.arange(len(values)) >= len(n)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), i, np.int32)), pa.array(values, mask=is_null), *[pa.array(c.astype(np.int64)) for c in counts]],
                                                 names=["column", "value", *names])

    parts = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInArrow(
        counted, ", ".join(["column int", "value double", *[f"{n} long" for n in names]]))
    return parts.groupBy("column", "value").agg(*[F.sum(n).alias(n) for n in names])


def pairwise_spearman(df: DataFrame, columns: Sequence[str], most_counts: int = MOST_VALUE_COUNTS) -> DataFrame:
    """Spearman correlation per column pair: Pearson of mid-ranks over rows where both are non-NULL.

    A value's rank depends on the pair, since each pair has its own rows. All of
    these ranks follow from how often each value occurs beside a number in each other column.
    Up to ``most_counts`` different values of all columns, every task gets the ranks and adds up the products of its
    rows, so nothing but sums is exchanged. Beyond it, each pair's values are ranked by :func:`spearman_of_pairs`.
    """
    cols = list(columns)
    # Written once, so that parsing the numbers isn't repeated for every use of a column.
    numbers = stored(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    counts = checkpointed(number_counts(numbers, cols, beside=True).where("value IS NOT NULL"))
    if counts.count() > most_counts:
        return spearman_of_pairs(numbers, cols)
    ranks, sizes, squares = _centred_ranks(counts.toArrow(), len(cols))
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    first, second = np.triu_indices(len(cols), 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(first))
        for batch in batches:
            own = np.stack([of[np.where(column.is_null().to_numpy(zero_copy_only=False), len(values), np.searchsorted(values, column.fill_null(0).to_numpy()))]
                            for column, (values, of) in zip(batch.columns, shared.value)])
            total += np.einsum("irj,jri->ij", own, own)[first, second]
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(total)], names=["i", "j", "sxy"])

    summed = numbers.mapInArrow(products, "i long, j long, sxy double").groupBy("i", "j").agg(F.sum("sxy").alias("sxy"))
    pairs = [(int(i), int(j), cols[i], cols[j], int(sizes[i, j]), float(squares[i, j]), float(squares[j, i])) for i, j in zip(first, second)]
    known = df.sparkSession.createDataFrame(pairs, "i long, j long, column_a string, column_b string, n long, sxx double, syy double")
    return known.join(F.broadcast(summed), ["i", "j"], "left").select(
        "column_a", "column_b", "n", pearson_from_sums(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy")).alias("spearman"))


def _centred_ranks(counts: pa.Table, width: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Mid-ranks less their mean, from the ``number_counts`` of ``width`` columns.

    Per column: its ascending values, and a row of ranks for each value with one entry per other column, which
    says whose rows are ranked. One more row of zeros stands for NULL. Then, per two columns, the number of their rows and the sum of squared ranks.
    """
    column, value = counts["column"].to_numpy(), counts["value"].to_numpy()
    beside = [counts[f"n{j}"].to_numpy() for j in range(width)]
    ranks, sizes, squares = [], np.zeros((width, width), dtype=np.int64), np.zeros((width, width))
    for i in range(width):
        own = np.flatnonzero(column == i)
        own = own[np.argsort(value[own])]
        centred = np.zeros((len(own) + 1, width))
        for j in range(width):
            held = beside[j][own]
            sizes[i, j] = held.sum()
            centred[:-1, j] = held.cumsum() - held + (held - sizes[i, j]) / 2
            squares[i, j] = (held * centred[:-1, j] ** 2).sum()
        ranks.append((value[own], centred))
    return ranks, sizes, squares


def spearman_of_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same correlations for columns of very many different values.

    Ranks are computed per pair from joint value counts; the data is never sorted as a whole.
    """
    pair = ["column_a", "column_b"]
    joint = pair_long(df, columns, "double").groupBy(*pair, "a", "b").agg(F.count(F.lit(1)).alias("_n"))
    sizes = joint.groupBy(*pair).agg(F.sum("_n").alias("n"))

    def mid_ranks(side: str) -> DataFrame:
        marg = joint.groupBy(*pair, side).agg(F.sum("_n").alias("_m"))
        pos = value_positions(marg, pair, side, "_m")
        return pos.select(*pair, side, (F.col("below") + (F.col("_m") + 1) / 2.0).alias(f"r{side}"))

    ranked = joint.join(mid_ranks("a"), on=[*pair, "a"]).join(mid_ranks("b"), on=[*pair, "b"]) \
        .join(F.broadcast(sizes), on=pair)
    mean = (F.col("n") + 1) / 2.0
    da, db = F.col("ra") - mean, F.col("rb") - mean
    sums = ranked.groupBy(*pair).agg(
        F.first("n").alias("n"),
        F.sum(F.col("_n") * da * db).alias("sxy"),
        F.sum(F.col("_n") * da * da).alias("sxx"),
        F.sum(F.col("_n") * db * db).alias("syy"),
    )
    every_pair = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    all_pairs = df.sparkSession.createDataFrame(every_pair, "column_a string, column_b string")
    out = all_pairs.join(sums, on=pair, how="left")
    return out.select(*pair, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      pearson_from_sums(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy")).alias("spearman"))


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cramér's V of every unordered pair of categorical columns (no bias correction).

    chi^2 = n * (sum O^2 / (R * C) - 1) over the non-empty cells only, so the
    r x c table is never materialised.
    """
    pair = ["column_a", "column_b"]
    cells = pair_long(df, columns).groupBy(*pair, "a", "b").agg(F.count(F.lit(1)).alias("o"))
    rows_tot = cells.groupBy(*pair, "a").agg(F.sum("o").alias("r_tot"))
    cols_tot = cells.groupBy(*pair, "b").agg(F.sum("o").alias("c_tot"))
    joined = cells.join(rows_tot, on=[*pair, "a"]).join(cols_tot, on=[*pair, "b"])
    per_pair = joined.groupBy(*pair).agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o").cast("double") / F.col("r_tot") * (F.col("o").cast("double") / F.col("c_tot"))).alias("phi"),
        F.count_distinct("a").alias("r"),
        F.count_distinct("b").alias("c"),
    )
    every_pair = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    all_pairs = df.sparkSession.createDataFrame(every_pair, "column_a string, column_b string")
    out = all_pairs.join(per_pair, on=pair, how="left")
    k = F.least(F.col("r"), F.col("c"))
    chi2 = F.greatest(F.col("n") * (F.col("phi") - 1), F.lit(0.0))
    v = F.when(k >= 2, F.sqrt(F.try_divide(chi2, F.col("n") * (k - 1))))
    return out.select(*pair, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), v.alias("v"))
