"""Penalised least squares whose rows stay on the executors.

Both fits minimise the sum of squared errors plus the sum of squared effects;
the constant is not penalised. Only sums by code or by pair of variables reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.session import checkpointed, stored
from wagewise.sources.workbooks import ship_code_with_tasks

# The search for level effects ends when its error has shrunk by this factor.
CONVERGED, MOST_STEPS = 1e-8, 2000


def level_effects(rows: DataFrame, factors: Sequence[str], value: str) -> DataFrame:
    """The effect of every code of every factor on ``value``: factor, code, rows, effect.

    Rows are first summed to how often each pair of codes of two factors
    occurs. Conjugate gradients then need one pass over these counts a step and
    never the rows or a dense matrix. The driver holds one number per code, so factors should be code lists, not keys.
    """
    ship_code_with_tasks()
    # Written once, since finding the rows can take far longer than summing them.
    rows = stored(rows.select(*factors, value))
    codes = [F.struct(F.lit(f).alias("factor"), F.col(f).alias("code")) for f in factors]
    sums = rows.select(F.explode(F.array(*codes)).alias("c"), F.col(value).alias("value")).groupBy("c").agg(F.count("*").alias("rows"), F.sum("value").alias("sum"))
    levels = sums.select("c.factor", "c.code", "rows", "sum").orderBy("factor", "code").toPandas()
    if levels.empty:
        return rows.sparkSession.createDataFrame([], "factor string, code string, rows long, effect double")
    pairs = [F.struct(a.alias("a"), b.alias("b")) for i, a in enumerate(codes) for b in codes[:i]]
    spark = rows.sparkSession
    places = F.broadcast(spark.createDataFrame([(f, c, i) for i, (f, c) in enumerate(zip(levels["factor"], levels["code"]))], "factor string, code string, place int"))

    def placed(side: str) -> DataFrame:
        return places.select(F.struct("factor", "code").alias(side), F.col("place").alias(f"{side}_place"))
    counted = rows.select(F.explode(F.array(*pairs)).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").cast("double").alias("times"))
    together = checkpointed(counted.join(placed("a"), "a").join(placed("b"), "b").select("a_place", "b_place", "times"))
    held, size = levels["rows"].to_numpy(float), len(levels)
    total = held.sum() / len(factors)

    def times_matrix(effects: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(size)
            for batch in batches:
                a, b, times = (c.to_numpy() for c in batch.columns)
                out += np.bincount(a, times * effects[b], size) + np.bincount(b, times * effects[a], size)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(out)], names=["place", "part"])
        sums = together.mapInArrow(part, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
        others = np.zeros(size)
        others[sums["place"]] = sums["part"]
        # Taking the constant out leaves each code's share of the mean effect.
        return others + (held + 1) * effects - held * (held @ effects) / total

    summed = levels["sum"].to_numpy(float)
    rest = summed - held * (summed.sum() / len(factors) / total)
    effects, scaled = np.zeros(size), rest / (held + 1)
    direction, error = scaled, rest @ scaled
    least = CONVERGED ** 2 * error
    for _ in range(MOST_STEPS):
        if error <= least:
            break
        moved = times_matrix(direction)
        step = error / (direction @ moved)
        effects, rest = effects + step * direction, rest - step * moved
        scaled = rest / (held + 1)
        error, before = rest @ scaled, error
        direction = scaled + error / before * direction
    else:
        raise ArithmeticError(f"level effects did not settle in {MOST_STEPS} steps")
    return spark.createDataFrame(levels[["factor", "code", "rows"]].assign(effect=effects), "factor string, code string, rows long, effect double")


def variable_effects(rows: DataFrame) -> DataFrame:
    """The effect of every variable: variable, effect; from rows (value, ratings: map of variable to number).

    A missing number takes the variable's mean. Tasks sum products of centred
    numbers, so only a matrix of variables by variables reaches the driver.
    """
    ship_code_with_tasks()
    spark = rows.sparkSession
    means = rows.select(F.explode("ratings").alias("variable", "number")).groupBy("variable").agg(F.avg("number").alias("mean")).orderBy("variable").toPandas()
    if means.empty:
        return spark.createDataFrame([], "variable string, effect double")
    names, centre = means["variable"].tolist(), means["mean"].to_numpy()
    middle, size = rows.agg(F.avg("value")).first()[0], len(means)
    numbers = F.array(*[F.col("ratings")[n] for n in names])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((size, size + 1))
        for batch in batches:
            table = np.array(batch.column(1).flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(len(batch), size) - centre
            table = np.where(np.isnan(table), 0, table)
            out += table.T @ np.column_stack([table, batch.column(0).to_numpy() - middle])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(out.size, dtype=np.int32)), pa.array(out.ravel())], names=["place", "part"])
    sums = rows.select("value", numbers.alias("numbers")).mapInArrow(products, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    matrix = np.zeros(size * (size + 1))
    matrix[sums["place"]] = sums["part"]
    matrix = matrix.reshape(size, size + 1)
    effects = np.linalg.solve(matrix[:, :size] + np.eye(size), matrix[:, size])
    return spark.createDataFrame(list(zip(names, effects.tolist())), "variable string, effect double")
