"""Nearest neighbours among rated things, some of whose ratings are missing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.operators.ranking import top_k_per_group
from wagewise.session import checkpointed
from wagewise.sources.workbooks import ship_code_with_tasks

# So many things are sent to the tasks at a time; each task compares a few of its own with them at once.
BLOCK, _AT_ONCE = 4096, 16
# Distances that agree to so many decimals are ties.
TIE_DECIMALS = 9


def nearest(ratings: DataFrame, k: int = 10, among: DataFrame | None = None) -> DataFrame:
    """The ``k`` nearest others of every code, from (code, ratings: map of variable to number): code, related, rank, distance, shared.

    The distance is the root of the mean squared difference over the variables
    that both have; those that share none are no neighbours. Ties follow the related code.
    ``among`` holds the codes that can be neighbours, by default all of ``ratings``.
    Every block of these is compared with all codes in one pass, and of each pass only the ``k`` best of a code leave a task.
    """
    ship_code_with_tasks()
    spark = ratings.sparkSession
    names = [r[0] for r in ratings.select(F.explode(F.map_keys("ratings")).alias("v")).distinct().orderBy("v").collect()]
    numbers = F.array(*[F.col("ratings")[n] for n in names]).cast("array<double>").alias("numbers")
    table = checkpointed(ratings.select("code", numbers))
    others = table if among is None else checkpointed(among.select("code", numbers))
    blocks = others.count() // BLOCK + 1

    def compare(codes: np.ndarray, others: np.ndarray):
        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, rows = np.array(batch.column(0).to_pylist(), dtype=object), _matrix(batch.column(1), len(names))
                for at in range(0, len(own), _AT_ONCE):
                    apart = (rows[at:at + _AT_ONCE, None, :] - others) ** 2
                    shared = (~np.isnan(apart)).sum(2)
                    distance = np.sqrt(np.where(shared > 0, np.nansum(apart, 2) / np.maximum(shared, 1), np.inf))
                    distance[own[at:at + _AT_ONCE, None] == codes] = np.inf
                    # Codes ascend, so a stable sort breaks ties by code.
                    best = np.argsort(distance.round(TIE_DECIMALS), axis=1, kind="stable")[:, :k]
                    row = np.repeat(np.arange(len(distance)), best.shape[1])
                    best = best.ravel()
                    good = np.isfinite(distance[row, best])
                    row, best = row[good], best[good]
                    yield pa.RecordBatch.from_arrays([pa.array(own[at + row], pa.string()), pa.array(codes[best], pa.string()), pa.array(distance[row, best]),
                                                      pa.array(shared[row, best].astype(np.int64))], names=["code", "related", "distance", "shared"])
        return near

    schema = "code string, related string, distance double, shared long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        some = others.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == block).orderBy("code").toArrow()
        if len(some):
            codes = np.array(some["code"].to_pylist(), dtype=object)
            found = found.unionByName(table.mapInArrow(compare(codes, _matrix(some["numbers"].combine_chunks(), len(names))), schema))
    return top_k_per_group(found, ["code"], k, [F.round("distance", TIE_DECIMALS), F.col("related")]).select("code", "related", "rank", "distance", "shared")


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers, NaN where one is missing."""
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    return np.array(lists.flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(len(lists), width)
