"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from wagewise.session import checkpointed


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node (all larger ones, or itself and the smaller ones) on its smallest neighbour."""
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = ordered.union(ordered.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else ordered
    hubs = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
    near = around.join(hubs, "a")
    if both_ways:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("hub").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("hub").alias("b")).union(hubs.select("a", F.col("hub").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b); a component is named by its smallest id.

    Each round is written to the checkpoint folder, so a lost executor costs one round.
    """
    edges, seen = checkpointed(edges.select("a", "b").where("a != b").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b")).distinct())
        seen = state
        edges = checkpointed(_stars(_stars(edges, both_ways=True), both_ways=False))
