"""Row proofs against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from wagewise.llm import hash_tree


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of nodes, and the siblings of each node on the way to it."""
    proofs, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for leaf, at in enumerate(owner):
            proofs[leaf] += [n for k, n in enumerate(runs[at // 16]) if k != at % 16]
        owner, nodes = [at // 16 for at in owner], [digest(*run) for run in runs]
    return nodes[0], proofs


def value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "é": 16, "": 2}, {"a": 4100, None: 257, "b": 256, **{f"s{i}": 1 for i in range(20)}}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 100_003, f"Text {i}\n" if i % 5 else None, source, "clash") for source, n in sizes.items() for i in range(n)]
    rows += rows[:1] if len(rows) > 1 else []
    df = spark.createDataFrame(rows, "id long, text string, total string, digest string").repartition(7)
    leaf = hash_tree.record_digest(F.col("id"), F.col("total"), F.col("text"))
    found = hash_tree.prove_rows(df, leaf, "id", "total").select(
        "row.*", "leaf", "subroot", "root", hash_tree.proof_digest(F.col("path")).alias("proof"),
        hash_tree.folded_root(F.col("leaf"), F.col("path")).alias("folded"), hash_tree.folded_root(F.lit("changed"), F.col("path")).alias("other")).collect()
    groups: dict = {}
    for id_, text, source, _ in rows:
        groups.setdefault(source, []).append((id_, digest(value(id_), value(source), value(text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([d for _, d in sorted(groups[s])]) for s in order}
    root, above = grow([trees[s][0] for s in order])
    expected = sorted((id_, leaf, trees[s][0], root, digest(*trees[s][1][k], *above[n]))
                      for n, s in enumerate(order) for k, (id_, leaf) in enumerate(sorted(groups[s])))
    assert sorted((r.id, r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.folded == root and (len(rows) == 1 or r.other != root) for r in found)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "b"), (None, "a"), (1, "a"), (1, "a")], "id long, text string")
    proven = hash_tree.prove_rows(df, hash_tree.record_digest(F.col("id"), F.col("text")), "id", "text")
    assert proven.where(hash_tree.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == 4
    assert hash_tree.prove_rows(df.limit(0), F.lit("x"), "id", "text").count() == 0
