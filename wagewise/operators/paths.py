"""Best ends of paths in a network of moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.session import checkpointed


def best_reachable(moves: DataFrame, values: DataFrame) -> DataFrame:
    """(code, best, moves, value, path) for every code with a move, from moves (code, next) and values (code, value).

    Each move must raise the value, so paths end. ``best`` has the highest value that any number of
    moves reaches; ties go to the fewest moves, then the smallest code. ``path`` lists the codes from ``code`` to ``best``.

    Every round lengthens the paths by one move. A code keeps only its best end, which suffices because
    the best end over one more move is among the best ends of the codes it leads to. Rounds stop when no end improves.
    """
    end = F.struct((-F.col("value")).alias("cost"), F.lit(0).alias("moves"), F.col("code").alias("best"), F.array("code").alias("path"))
    ends = checkpointed(values.select("code", end.alias("end")))
    steps = checkpointed(moves.select(F.col("code").alias("origin"), F.col("next").alias("code")))
    improved = not steps.isEmpty()
    while improved:
        further = F.struct(F.col("end.cost").alias("cost"), (F.col("end.moves") + 1).alias("moves"), F.col("end.best").alias("best"),
                           F.concat(F.array("origin"), F.col("end.path")).alias("path"))
        longer = steps.join(ends, "code").select(F.col("origin").alias("code"), further.alias("end"), F.lit(True).alias("new"))
        both = longer.unionByName(ends.select("code", "end", F.lit(False).alias("new")))
        merged = checkpointed(both.groupBy("code").agg(F.min("end").alias("end"), F.min(F.when(~F.col("new"), F.col("end"))).alias("before")))
        improved = not merged.where(F.col("end") != F.col("before")).isEmpty()
        ends = merged.select("code", "end")
    return ends.where("end.moves > 0").select("code", "end.best", "end.moves", (-F.col("end.cost")).alias("value"), "end.path")
