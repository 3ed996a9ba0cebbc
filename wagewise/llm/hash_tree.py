"""Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it belongs to it.

Rows are leaves. Each group of rows (say, all of one source) has a tree of its
own, and the groups' roots are the leaves of a last tree. While a tree has several nodes, every
run of ``FANOUT`` neighbours becomes one node of the next level, the digest of their digests.

Only every ``LEVELS_APART``-th level is stored, as aligned subtrees of bounded
size: one row per subtree with the digests at its foot. Proofs are read off
from the top down: each stored subtree is joined with the proof of its own top,
the levels between are computed again from its foot, their siblings go into the proofs, and the rest is forgotten.

Leaves ascend by id; missing ids come first, and rows with one id follow
their digests, so repeated rows have a leaf each. A missing group is a group of its own, before all
others. An empty table has no root and no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewise.session import checkpointed

FANOUT, LEVELS_APART = 16, 2
_SPAN = FANOUT ** LEVELS_APART


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it, so that no two rows read the same; ``-`` is a missing one."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _node(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _level_above(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: _node(F.slice(level, run * FANOUT + 1, FANOUT)))


def _with_levels(subtrees: DataFrame) -> DataFrame:
    """Adds the levels of each subtree from its foot (level_0) to its top; a tree's root stays as it is."""
    out = subtrees.withColumn("level_0", F.col("foot.digest"))
    for k in range(LEVELS_APART):
        out = out.withColumn(f"level_{k + 1}", F.when(F.col("total") > FANOUT ** k, _level_above(F.col(f"level_{k}"))).otherwise(F.col(f"level_{k}")))
    return out


@dataclass(frozen=True)
class Tree:
    """``stored`` holds the subtrees of every stored level, the lowest first; ``roots`` has one row per tree: tree, digest."""

    stored: list[DataFrame]
    roots: DataFrame


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's position in its tree (``at``) and the tree's number of leaves (``total``)."""
    # Equal rows still differ in the last key, so they can be dealt to several tasks.
    keys = ["tree", "order", "digest", "copy"]
    sorted_rows = (leaves.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*keys)
                   .sortWithinPartitions(*keys).drop("copy", "order"))
    placed = checkpointed(sorted_rows.withColumn("place", F.monotonically_increasing_id()).withColumn("task", F.shiftright("place", 33)))
    tasks = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("task")) - F.col("held")
    starts = tasks.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("total"))
    return placed.join(starts, ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def _grow(leaves: DataFrame) -> Tree:
    """All stored levels over the leaves (tree, order, digest, row)."""
    nodes, stored = _numbered(leaves), []
    while True:
        subtree = F.floor(F.col("at") / _SPAN).cast("long").alias("subtree")
        foot = F.sort_array(F.collect_list(F.struct("at", "digest", *(["row"] if "row" in nodes.columns else [])))).alias("foot")
        stored.append(checkpointed(nodes.groupBy("tree", "total", subtree).agg(foot)))
        tops = _with_levels(stored[-1])
        nodes = tops.select("tree", F.col("subtree").alias("at"), F.ceil(F.col("total") / _SPAN).cast("long").alias("total"),
                            F.get(f"level_{LEVELS_APART}", F.lit(0)).alias("digest"))
        if (stored[-1].agg(F.max("total")).first()[0] or 0) <= _SPAN:
            return Tree(stored, nodes.select("tree", "digest"))


def _proofs(tree: Tree, above: DataFrame) -> DataFrame:
    """The proof of every leaf, given one row per tree with the steps above its root (``path``) and any other columns, which stay."""
    known = above.withColumn("subtree", F.lit(0).cast("long"))
    for subtrees in reversed(tree.stored):
        rows = _with_levels(subtrees).join(known, ["tree", "subtree"])
        leaf = rows.select("*", F.posexplode("foot").alias("place", "node"))
        steps = []
        for k in range(LEVELS_APART):
            own = F.floor(F.col("place") / FANOUT ** k).cast("int")
            run = F.slice(f"level_{k}", own - own % FANOUT + 1, FANOUT)
            siblings = F.concat(F.slice(run, F.lit(1), own % FANOUT), F.slice(run, own % FANOUT + 2, FANOUT))
            steps.append(F.when(F.col("total") > FANOUT ** k, F.struct((own % FANOUT).alias("place"), siblings.alias("siblings"))))
        kept = [c for c in above.columns if c not in ("tree", "path")]
        known = leaf.select("tree", F.col("node.at").alias("subtree"), *kept, "node", F.concat(F.array_compact(F.array(*steps)), "path").alias("path"))
        if subtrees is not tree.stored[0]:
            known = known.drop("node")
    return known


def prove_rows(df: DataFrame, digest: Column, id_col: str, group_col: str) -> DataFrame:
    """The rows of ``df`` as a struct ``row``, each with its leaf, subroot, root and path.

    ``digest`` is the digest of a row (see ``record_digest``). ``path`` leads
    from the leaf to the root: at each step the node's place among its siblings, and their digests. Pass only the
    columns that the result needs; they may have any names, but no maps.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    # A missing group sorts before every text.
    group = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("-"))
    groups = _grow(df.select(group.alias("tree"), F.col(f"`{id_col}`").alias("order"), digest.alias("digest"), row.alias("row")))
    whole = _grow(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct(F.col("tree").alias("group")).alias("row")))
    top = whole.roots.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<place: int, siblings: array<string>>>").alias("path"))
    subroots = _proofs(whole, top).select(F.col("node.row.group").alias("tree"), F.col("node.digest").alias("subroot"), "root", "path")
    return _proofs(groups, subroots).select("node.row", F.col("node.digest").alias("leaf"), "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the dataset's root if the row was changed."""
    return F.aggregate(path, leaf, lambda node, step: _node(F.concat(
        F.slice(step["siblings"], F.lit(1), step["place"]), F.array(node), F.slice(step["siblings"], step["place"] + 1, FANOUT))))


def proof_digest(path: Column) -> Column:
    """One digest for a whole proof: all siblings from the leaf up, left to right."""
    return _node(F.flatten(F.transform(path, lambda step: step["siblings"])))
