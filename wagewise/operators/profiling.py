"""Exploratory profiling of a table as small long-format DataFrames.

Each section is one or two aggregations over the whole table. Column-wise
statistics unpivot the columns inside the scan stage and aggregate by
(column, value) with map-side combining, so a wide table costs one job per
section, not one per column. Exact and approximate variants exist where the
exact answer needs a distinct count or an order statistic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wagewise.functions.numbers import is_number_text
from wagewise.functions.text import characters, unicode_trim, words
from wagewise.operators.checks import duplicate_rows, row_counts, row_digest
from wagewise.operators.ranking import top_k_per_group
from wagewise.operators.stats import number_counts, pairwise_pearson, quantiles_of_counts
from wagewise.session import checkpointed, stored
from wagewise.sources.workbooks import ship_code_with_tasks

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
QUANTILE_NAMES = ("p05", "p25", "p50", "p75", "p95")
BOOLEAN_WORDS = ("true", "false", "t", "f")
# Bytes of table rows whose values a task counts at once.
BYTES_AT_ONCE = 64 << 20


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _long_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(position, column_name, value) for the listed columns, values cast to text."""
    positions = {c: i + 1 for i, c in enumerate(df.columns)}
    structs = F.array(*[F.struct(F.lit(positions[c]).alias("position"), F.lit(c).alias("column_name"),
                                 F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.explode(structs).alias("c")).select("c.*")


def _long_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    structs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                        for c in columns])
    return df.select(F.explode(structs).alias("c")).select("c.*")


def _number_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, _n): how often each number, or NULL, occurs in each column; counted once for all uses."""
    names = F.array(*[F.lit(c) for c in columns])
    return checkpointed(number_counts(df, columns).select(names[F.col("column")].alias("column_name"), "value", F.col("n").alias("_n")))


def value_counts(df: DataFrame) -> DataFrame:
    """(column_name, value, _n): how often each value as text, or NULL, occurs in each column; counted once for all uses.

    Tasks count their own rows first, so only different values are exchanged.
    """
    ship_code_with_tasks()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for i, column in enumerate(pa.Table.from_batches(rows).columns):
                values, n = column.value_counts().flatten()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), i, np.int32)), values, n], names=["column", "value", "_n"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= BYTES_AT_ONCE:
                yield from counts(held)
                held = []
        if held:
            yield from counts(held)

    names = F.array(*[F.lit(c) for c in df.columns])
    parts = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).mapInArrow(counted, "column int, value string, _n long")
    return stored(parts.groupBy("column", "value").agg(F.sum("_n").alias("_n")).select(names[F.col("column")].alias("column_name"), "value", "_n"))


def _values(df: DataFrame, columns: Sequence[str], counts: DataFrame | None) -> DataFrame:
    """(column_name, value, _n) of the listed columns: their ``value_counts`` where known, else a row for each cell."""
    if counts is None:
        return _long_text(df, columns).select("column_name", "value", F.lit(1).cast("long").alias("_n"))
    return counts.where(F.col("column_name").isin(*columns))


# --------------------------------------------------------------------------------------
# Table level
# --------------------------------------------------------------------------------------

def profile_overview(df: DataFrame, counts: DataFrame | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """Rows, columns, missing cells and fully repeated rows (NULL equals NULL).

    They follow from the table's ``value_counts`` and its repeated rows, where both are known.
    """
    ncols = len(df.columns)
    if counts is not None and repeated is not None:
        cells = counts.agg(F.sum(F.when(F.col("column_name") == df.columns[0], F.col("_n"))).alias("rows"),
                           F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("missing_cells"))
        copies = repeated.agg(F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).alias("copies"))
        stats = cells.crossJoin(copies).withColumn("distinct_rows", F.coalesce("rows", F.lit(0)) - F.col("copies"))
    else:
        nulls_in_row = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
        per_row = row_counts(df.select(nulls_in_row.alias("_nulls"), row_digest(df.columns).alias("_row")), "_row_count")
        stats = per_row.agg(F.sum("_row_count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                            F.sum(F.col("_nulls") * F.col("_row_count")).alias("missing_cells"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    missing = F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long")
    duplicates = (rows - F.col("distinct_rows")).cast("long")
    return stats.select(
        rows.alias("rows"), F.lit(ncols).cast("int").alias("columns"), missing.alias("missing_cells"),
        F.try_divide(missing, rows * ncols).alias("missing_share"),
        duplicates.alias("duplicate_rows"), F.try_divide(duplicates, rows).alias("duplicate_share"))


def profile_sample(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first and last ``n`` rows under an order; rank 1 is the very first / very last row.

    The order's columns alone tell which rows can be among them, so only these rows are computed whole.
    """
    key = F.struct(*order_by)
    first, last = [F.col(c).asc_nulls_first() for c in order_by], [F.col(c).desc_nulls_last() for c in order_by]
    keys = df.select(*order_by)
    head = df.where(key <= keys.orderBy(*first).limit(n).agg(F.max(key)).scalar()).orderBy(*first).limit(n)
    tail = df.where(key >= keys.orderBy(*last).limit(n).agg(F.min(key)).scalar()).orderBy(*last).limit(n)
    from wagewise.operators.ranking import rank_small
    h = rank_small(head, [F.col(c).asc_nulls_first() for c in order_by]).withColumn("end", F.lit("head"))
    t = rank_small(tail, [F.col(c).desc_nulls_last() for c in order_by]).withColumn("end", F.lit("tail"))
    cols = ["end", "rank", *df.columns]
    return h.select(*cols).unionByName(t.select(*cols))


def profile_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their occurrences."""
    return duplicate_rows(df)


# --------------------------------------------------------------------------------------
# Column level
# --------------------------------------------------------------------------------------

def profile_columns(df: DataFrame, approx: bool = False, rsd: float = 0.01, counts: DataFrame | None = None) -> DataFrame:
    """Per column: type, non-NULL and NULL counts and shares, distinct non-NULL values.

    The exact variant counts (column, value) groups; the approximate one keeps
    one HyperLogLog sketch per column (relative standard deviation ``rsd``)
    and shuffles only the sketches. ``counts`` are the table's ``value_counts``, where known.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    positions = {c: i + 1 for i, c in enumerate(df.columns)}
    if approx:
        per_col = _values(df, df.columns, counts).groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0)).alias("non_null"),
            F.approx_count_distinct("value", rsd).alias("distinct"),
            F.sum("_n").alias("rows"))
    else:
        per_value = _values(df, df.columns, counts).groupBy("column_name", "value").agg(F.sum("_n").alias("_n"))
        per_col = per_value.groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0)).alias("non_null"),
            F.count("value").alias("distinct"),
            F.sum("_n").alias("rows"))
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    pos_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(positions[c]))])
    rows = F.col("rows").cast("long")
    non_null = F.col("non_null").cast("long")
    return per_col.select(
        "column_name", pos_map[F.col("column_name")].cast("int").alias("position"),
        type_map[F.col("column_name")].alias("data_type"), non_null.alias("non_null"),
        (rows - non_null).alias("nulls"), F.try_divide(rows - non_null, rows).alias("null_share"),
        F.col("distinct").cast("long").alias("distinct"),
        F.try_divide(F.col("distinct"), rows).alias("distinct_share"))


def profile_types(df: DataFrame, columns: Sequence[str] | None = None, max_categories: int = 50,
                  numeric_threshold: float = 0.95, counts: DataFrame | None = None) -> DataFrame:
    """Classify text columns (values trimmed first) as empty, boolean, numeric, categorical or text.

    ``counts`` are the table's ``value_counts``, where known.
    """
    cols = list(columns or _text_columns(df))
    trimmed = _values(df, cols, counts).select("column_name", unicode_trim(F.col("value")).alias("value"), "_n")
    per_value = trimmed.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.sum("_n").alias("_n"))
    filled = F.col("value") != ""
    per_col = per_value.groupBy("column_name").agg(
        F.sum(F.when(filled, F.col("_n")).otherwise(0)).alias("non_blank"),
        F.sum(F.when(filled & is_number_text(F.col("value")), F.col("_n")).otherwise(0)).alias("numeric"),
        F.sum(F.when(filled & ~F.lower(F.col("value")).isin(*BOOLEAN_WORDS), F.col("_n")).otherwise(0))
        .alias("non_boolean"),
        F.count(F.lit(1)).alias("distinct"))
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = every.join(per_col, on="column_name", how="left").na.fill(0, ["non_blank", "numeric", "non_boolean",
                                                                          "distinct"])
    share = F.when(F.col("non_blank") > 0, F.col("numeric") / F.col("non_blank"))
    kind = (F.when(F.col("non_blank") == 0, "empty")
            .when(F.col("non_boolean") == 0, "boolean")
            .when(share >= numeric_threshold, "numeric")
            .when(F.col("distinct") <= max_categories, "categorical")
            .otherwise("text"))
    return out.select("column_name", F.col("non_blank").cast("long").alias("non_blank"),
                      share.alias("numeric_share"), F.col("distinct").cast("long").alias("distinct"),
                      kind.alias("inferred_type"))


def _moment_stats(long: DataFrame) -> DataFrame:
    n = F.count("value")
    g1 = F.skewness("value")
    g2 = F.kurtosis("value")
    stats = long.groupBy("column_name").agg(
        n.alias("count"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.sum("value").alias("sum"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.var_pop("value").alias("_m2"),
        g1.alias("_g1"), g2.alias("_g2"),
        F.count_if(F.col("value") == 0).alias("zeros"), F.count_if(F.col("value") < 0).alias("negatives"))
    return _shape_stats(stats)


def _moments_of_counts(counts: DataFrame) -> DataFrame:
    """The same statistics from how often each value occurs."""
    n, value = F.col("_n"), F.col("value")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    sums = counts.groupBy("column_name").agg(
        rows(value.isNotNull()).alias("count"), rows(value.isNull()).alias("missing"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.sum(n * value).alias("sum"), rows(value == 0).alias("zeros"), rows(value < 0).alias("negatives")) \
        .withColumn("mean", F.when(F.col("min") == F.col("max"), F.col("min")).otherwise(F.try_divide("sum", "count")))
    off = value - F.col("mean")
    central = counts.join(F.broadcast(sums.select("column_name", "mean")), "column_name").groupBy("column_name").agg(
        *[F.sum(n * F.pow(off, F.lit(k))).alias(f"_s{k}") for k in (2, 3, 4)])
    count, m2 = F.col("count"), F.try_divide("_s2", "count")
    return _shape_stats(sums.join(F.broadcast(central), "column_name").select(
        *sums.columns, F.when(count >= 2, F.sqrt(F.try_divide(F.col("_s2"), count - 1))).alias("std"), m2.alias("_m2"),
        F.try_divide(F.try_divide("_s3", "count"), F.pow(m2, F.lit(1.5))).alias("_g1"), (F.try_divide(F.try_divide("_s4", "count"), m2 * m2) - 3).alias("_g2")))


def _shape_stats(stats: DataFrame) -> DataFrame:
    cnt = F.col("count").cast("double")
    usable = (F.col("_m2") > 0) & ~F.isnan(F.col("_g1"))
    skew = F.when((F.col("count") >= 3) & usable,
                  F.col("_g1") * F.sqrt(cnt * (cnt - 1)) / (cnt - 2))
    kurt = F.when((F.col("count") >= 4) & usable,
                  (cnt - 1) / ((cnt - 2) * (cnt - 3)) * ((cnt + 1) * F.col("_g2") + 6))
    empty = F.col("count") == 0
    return stats.select(
        "column_name", F.col("count").cast("long").alias("count"), F.col("missing").cast("long").alias("missing"),
        "min", "max", "sum", "mean", "std", skew.alias("skewness"), kurt.alias("kurtosis"),
        F.when(~empty, F.col("zeros")).cast("long").alias("zeros"),
        F.when(~empty, F.col("negatives")).cast("long").alias("negatives"))


def profile_numeric(df: DataFrame, columns: Sequence[str], approx: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Summary statistics, quantiles (exact or approximate) and sample-corrected shape measures."""
    if approx:
        long = _long_numbers(df, columns)
        moments = _moment_stats(long)
        q = long.groupBy("column_name").agg(
            F.percentile_approx("value", list(QUANTILES), accuracy).alias("_q"))
        quant = q.select("column_name", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)])
    else:
        counts = _number_counts(df, columns)
        moments = _moments_of_counts(counts)
        quant = quantiles_of_counts(counts.where("value IS NOT NULL"), "column_name", "value", QUANTILES, QUANTILE_NAMES)
    out = moments.join(F.broadcast(quant), on="column_name", how="left")
    return out.select("column_name", "count", "missing", "min", "max", "sum", "mean", "std",
                      *QUANTILE_NAMES, (F.col("p75") - F.col("p25")).alias("iqr"),
                      "skewness", "kurtosis", "zeros", "negatives")


def _value_counts(df: DataFrame, columns: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    return _values(df, columns, counts).groupBy("column_name", "value").agg(F.sum("_n").alias("count"))


def profile_frequencies(df: DataFrame, columns: Sequence[str] | None = None, k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most common values of each column with counts and shares of all rows; ``counts`` are the table's ``value_counts``, where known."""
    per_value = _value_counts(df, list(columns or _text_columns(df)), counts)
    totals = per_value.groupBy("column_name").agg(F.sum("count").alias("_rows"))
    top = top_k_per_group(per_value.where(F.col("value").isNotNull()), ["column_name"], k,
                          [F.col("count").desc(), F.col("value").asc()])
    return top.join(F.broadcast(totals), on="column_name").select(
        "column_name", "rank", "value", F.col("count").cast("long").alias("count"),
        (F.col("count") / F.col("_rows")).alias("share"))


def profile_heavy_hitters(df: DataFrame, columns: Sequence[str] | None = None,
                          min_share: float = 0.01) -> DataFrame:
    """Every value whose count is at least ``min_share`` of all rows, per column.

    A frequent-items sketch names the candidates (it misses none, and holds at
    most ``2 / min_share`` a column); only those are counted exactly.
    """
    cols = list(columns or _text_columns(df))
    rows = df.count()
    sketch = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).freqItems(cols, min_share / 2)
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_freqItems").alias("items")) for c in cols])
    candidates = sketch.select(F.explode(per_column).alias("c")).select("c.column_name", F.explode("c.items").alias("value"))
    counts = _long_text(df, cols).join(F.broadcast(candidates), on=["column_name", "value"]) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= min_share * rows).select(
        "column_name", "value", "count", F.try_divide(F.col("count"), F.lit(rows)).alias("share"))


def _bin_stats(long: DataFrame, bins: int) -> DataFrame:
    return long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)


def bin_of(value: Column, lo: Column, hi: Column, w: Column, bins: int) -> Column:
    """Equal-width bin 1..bins; the maximum falls in the last bin and a constant axis in bin 1."""
    raw = F.floor((value - lo) / w).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def profile_histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column, empty bins included; one bin for a constant column."""
    values = _number_counts(df, columns).where(F.col("value").isNotNull())
    stats = _bin_stats(values, bins)
    binned = values.join(F.broadcast(stats), on="column_name") \
        .select("column_name", "_n", bin_of(F.col("value"), F.col("lo"), F.col("hi"), F.col("w"), bins).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.sum("_n").alias("count"))
    frame = stats.select("column_name", "lo", "hi", "w", F.explode(
        F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
        .alias("bin"))
    out = frame.join(counts, on=["column_name", "bin"], how="left")
    constant = F.col("hi") == F.col("lo")
    return out.select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        F.when(constant, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        F.when(constant, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def profile_histogram_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 10) -> DataFrame:
    """Two-dimensional equal-width bin counts of non-empty cells per column pair."""
    structs = F.array(*[F.struct(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
                                 F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
                        for x, y in pairs])
    long = df.select(F.explode(structs).alias("p")).select("p.*") \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    keys = ["x_column", "y_column"]
    stats = long.groupBy(*keys).agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"),
                                    F.min("y").alias("ylo"), F.max("y").alias("yhi"))
    binned = long.join(F.broadcast(stats), on=keys).select(
        *keys,
        bin_of(F.col("x"), F.col("xlo"), F.col("xhi"), (F.col("xhi") - F.col("xlo")) / bins, bins).alias("x_bin"),
        bin_of(F.col("y"), F.col("ylo"), F.col("yhi"), (F.col("yhi") - F.col("ylo")) / bins, bins).alias("y_bin"))
    return binned.groupBy(*keys, "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count")) \
        .select(*keys, F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), F.col("count").cast("long"))


# --------------------------------------------------------------------------------------
# Text
# --------------------------------------------------------------------------------------

def profile_text(df: DataFrame, columns: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    """Length statistics (in code points) per text column over its non-NULL values; ``counts`` are the table's ``value_counts``, where known."""
    values = _values(df, columns, counts).where(F.col("value").isNotNull())
    length, n = F.char_length("value"), F.col("_n")
    return values.groupBy("column_name").agg(
        F.sum(n).alias("non_null"),
        F.sum(F.when(unicode_trim(F.col("value")) == "", n).otherwise(0)).alias("blank"),
        F.min(length).cast("int").alias("min_length"), F.max(length).cast("int").alias("max_length"),
        (F.sum(length * n) / F.sum(n)).alias("mean_length"))


def _top_tokens(df: DataFrame, columns: Sequence[str], tokens, name: str, k: int) -> DataFrame:
    """Each distinct value is split once and its tokens count as often as the value occurs."""
    values = _value_counts(df, columns).where(F.col("value").isNotNull())
    exploded = values.select("column_name", "count", F.explode(tokens(F.col("value"))).alias(name))
    counts = exploded.groupBy("column_name", name).agg(F.sum("count").alias("count"))
    top = top_k_per_group(counts, ["column_name"], k, [F.col("count").desc(), F.col(name).asc()])
    return top.select("column_name", "rank", name, F.col("count").cast("long").alias("count"))


def profile_words(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most common lower-cased words (runs of letters or digits) per column."""
    return _top_tokens(df, columns, words, "word", k)


def profile_characters(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most common characters per column, whitespace included, case kept."""
    return _top_tokens(df, columns, characters, "character", k)


# --------------------------------------------------------------------------------------
# Relations between columns
# --------------------------------------------------------------------------------------

def profile_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair over rows where both are non-NULL."""
    return pairwise_pearson(df, columns)


def profile_missing_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Counts of each distinct list of NULL columns (in column order) and its share of rows."""
    cols = list(columns or df.columns)
    # Rows are counted by bits that stand for up to 60 columns each; only the different patterns are spelled out.
    bits = [sum((F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(0).cast("long") for i, c in enumerate(cols[at:at + 60])), F.lit(0).cast("long")).alias(f"_bits{at // 60}")
            for at in range(0, len(cols), 60)]
    names = F.filter(F.array(*[F.when(F.getbit(F.col(f"_bits{i // 60}"), F.lit(i % 60)) == 1, F.lit(c)) for i, c in enumerate(cols)]), lambda x: x.isNotNull())
    patterns = df.select(*bits).groupBy(*[f"_bits{i}" for i in range(len(bits))]).agg(F.count(F.lit(1)).alias("rows")).select(names.alias("missing_columns"), "rows")
    total = df.count()
    return patterns.select("missing_columns", F.col("rows").cast("long").alias("rows"),
                           (F.col("rows") / F.lit(total)).alias("share"))


def profile_alerts(df: DataFrame, measures: Sequence[str], thresholds: dict[str, float] | None = None) -> DataFrame:
    """Flag empty, constant, unique, mostly missing, mostly zero, skewed and highly correlated columns."""
    t = {"missing": 0.2, "zeros": 0.1, "skewed": 20.0, "correlation": 0.9}
    t.update(thresholds or {})
    # Written once, so that parsing the numbers isn't repeated for every section.
    df = stored(df)
    counts = _number_counts(df, measures)
    nums = _moments_of_counts(counts)
    rows = F.sum("_n")
    nulls = rows - F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))), F.lit(0))
    cols = counts.groupBy("column_name").agg(nulls.alias("nulls"), F.count("value").alias("distinct"), F.try_divide(nulls, rows).alias("null_share"), rows.alias("rows"))
    others = [c for c in df.columns if c not in measures]
    if others:
        cols = cols.unionByName(profile_columns(df.select(*others)).select("column_name", "nulls", "distinct", "null_share", (F.col("nulls") + F.col("non_null")).alias("rows")))
    rows_total = F.col("rows")
    basic = cols.select("column_name", F.explode(F.array(
        F.struct(F.lit("empty").alias("alert"), (F.col("distinct") == 0).alias("hit"),
                 F.lit(None).cast("double").alias("value")),
        F.struct(F.lit("constant").alias("alert"), (F.col("distinct") == 1).alias("hit"),
                 F.lit(None).cast("double").alias("value")),
        F.struct(F.lit("unique").alias("alert"), ((F.col("distinct") == rows_total) & (rows_total > 0)).alias("hit"),
                 F.lit(None).cast("double").alias("value")),
        F.struct(F.lit("missing").alias("alert"), (F.col("null_share") >= t["missing"]).alias("hit"),
                 F.col("null_share").alias("value")),
    )).alias("a"), "rows")
    basic = basic.where("a.hit").select("column_name", F.col("a.alert").alias("alert"),
                                         F.lit(None).cast("string").alias("other_column"),
                                         F.col("a.value").alias("value"))
    numeric = nums.select("column_name", F.explode(F.array(
        F.struct(F.lit("zeros").alias("alert"), F.try_divide("zeros", F.col("count") + F.col("missing")).alias("value")),
        F.struct(F.lit("skewed").alias("alert"), F.col("skewness").alias("value")),
    )).alias("a")).select("column_name", F.col("a.alert").alias("alert"), F.col("a.value").alias("value"))
    numeric = numeric.where(((F.col("alert") == "zeros") & (F.col("value") >= t["zeros"])) |
                            ((F.col("alert") == "skewed") & (F.abs(F.col("value")) > t["skewed"]))) \
        .select("column_name", "alert", F.lit(None).cast("string").alias("other_column"), "value")
    corr = profile_correlations(df, measures).where(F.abs(F.col("pearson")) >= t["correlation"]) \
        .select(F.col("column_a").alias("column_name"), F.lit("high_correlation").alias("alert"),
                F.col("column_b").alias("other_column"), F.col("pearson").alias("value"))
    return basic.unionByName(numeric).unionByName(corr)
