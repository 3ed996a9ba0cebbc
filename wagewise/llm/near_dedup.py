"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures, confirmed on full sets.

1. Texts become sets of 5-word shingles; documents with equal sets are one
   class from here on, so thousands of copies count once.
2. A signature holds 60 positions of 16 bits. Documents that share 85% of
   their shingles differ in 9 positions on average; more than 23 is a matter of one pair
   in several hundred thousand. The 60 positions are cut into 12 chunks: if at most 23
   differ, some chunk has at most one difference (pigeonhole). Each chunk is
   looked up once for every position left out, which finds all pairs under the threshold.
   Lower percentages get shorter chunks, and with them a larger distance (29 at 80%).
3. Among documents with a common key, those within the threshold are chained into candidate
   clusters; no pairs leave the task.
4. Within each cluster, links are decided on the full shingle sets. Connected
   components of the links are the groups.

A key or cluster too large for one task is dealt out as pairs of blocks, which
still compares everything in it.

NULL texts and texts without words have an empty set and are linked with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.llm.components import connected_components
from wagewise.llm.hashing import Rolling, in_slices, joined_bytes, lower_ascii, mix, word_bounds, word_hashes
from wagewise.sources.workbooks import ship_code_with_tasks
from wagewise.session import checkpointed

SHINGLE_WORDS = 5
LINK_PERCENT = 85
POSITIONS = 60
# At most this share of the pairs at the percentage itself may differ in more positions than the look-up covers.
MAX_MISSED = 1e-5
# Limits of one task's share of a key (documents) and of a cluster (shingles); larger ones are dealt out in blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2000, 500_000

_SUMMARY = "struct<n: long, low: long, high: long, signature: binary>"
_SUMMARY_TYPE = pa.struct([("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("signature", pa.binary())])
_EDGES = "a long, b long"


def missed_share(percent: int, distance: int) -> float:
    """The share of pairs with ``percent`` of their shingles in common whose signatures differ in more than ``distance`` positions."""
    differ = 1 - percent / 100
    return sum(math.comb(POSITIONS, k) * differ ** k * (1 - differ) ** (POSITIONS - k) for k in range(distance + 1, POSITIONS + 1))


def chunk_positions(percent: int) -> int:
    """The longest chunks that still find the pairs at ``percent``; two positions find every pair with any in common."""
    return next((size for size in (5, 4, 3) if missed_share(percent, max_distance(size)) <= MAX_MISSED), 2)


def max_distance(chunk: int) -> int:
    """In how many positions signatures may differ so that one chunk of ``chunk`` positions has at most one difference."""
    return 2 * (POSITIONS // chunk) - 1


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts end to end, and where each text's begin."""
    data, bounds = joined_bytes(texts)
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, bounds)
    words = np.diff(first)
    count = np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(words)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[:-1][text]
    hashes = Rolling(word_hashes(data, starts, ends)).of(at, np.minimum(at + SHINGLE_WORDS, first[1:][text]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[fresh], np.searchsorted(text[fresh], np.arange(len(words) + 1))


def summary_column(text: Column) -> Column:
    """Set size, a 128-bit fingerprint of the set, and the signature of each text."""
    def summaries(texts: pa.Array) -> pa.Array:
        hashes, first = shingle_sets(texts)
        size = np.diff(first)
        some = np.flatnonzero(size)
        signature = np.zeros((len(size), POSITIONS), dtype=np.uint16)
        low, high = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
        if len(some):
            begin = first[:-1][some]
            low[some] = np.add.reduceat(mix(hashes), begin)
            high[some] = np.add.reduceat(mix(hashes * np.uint64(5) + np.uint64(1)), begin)
            for k, factor in enumerate(mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)):
                signature[some, k] = mix(np.minimum.reduceat(hashes * factor, begin)).astype(np.uint16)
        return pa.StructArray.from_arrays([pa.array(size, pa.int64()), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                                           pa.array([s.tobytes() for s in signature], pa.binary())], fields=list(_SUMMARY_TYPE))

    @F.arrow_udf(_SUMMARY)
    def summary(texts: pa.Array) -> pa.Array:
        return in_slices(summaries, texts)
    return summary(text)


def key_column(signature: Column, chunk_size: int) -> Column:
    """The look-up keys of a signature: each chunk with each of its positions left out."""
    chunks = POSITIONS // chunk_size

    @F.arrow_udf("array<long>")
    def keys(signatures: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint16).reshape(-1, chunks, chunk_size).astype(np.uint64)
        out = np.empty((len(rows), POSITIONS), dtype=np.uint64)
        for left_out in range(chunk_size):
            for chunk in range(chunks):
                key = np.full(len(rows), chunk * chunk_size + left_out + 1, dtype=np.uint64)
                for k in range(chunk_size):
                    if k != left_out:
                        key = mix(key * np.uint64(3) + rows[:, chunk, k])
                out[:, chunk * chunk_size + left_out] = key
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * POSITIONS, pa.array(out.ravel().view(np.int64)))
    return keys(signature)


def _in_blocks(df: DataFrame, blocks: Column) -> DataFrame:
    """Deal the rows of a group into ``blocks`` blocks and send each to every pair of blocks that it is in (column part)."""
    own = F.pmod(F.xxhash64("id"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    return df.withColumn("part", F.explode(pairs))


def _stars_of(ids: np.ndarray, group: np.ndarray) -> list[np.ndarray]:
    """Edges from each member of a group to its smallest id; ``group`` numbers the groups."""
    order = np.lexsort((ids, group))
    first = np.ones(len(ids), dtype=bool)
    first[1:] = group[order][1:] != group[order][:-1]
    hub = ids[order][np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
    return [ids[order][~first], hub[~first]]


def _linked(count: int, near) -> np.ndarray:
    """Component numbers of ``count`` nodes, given ``near(node)``: which nodes it is linked with."""
    component = np.arange(count)
    for node in range(count):
        joined = np.unique(component[near(node)])
        if len(joined) > 1:
            component[np.isin(component, joined)] = joined[0]
            if (component == component[0]).all():
                break
    return component


def _close_signatures(distance: int):
    def close(table: pa.Table) -> pa.Table:
        """Chains of documents within the signature distance, for each key of a bucket."""
        keys, ids = (table[c].to_numpy() for c in ("slot", "id"))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint16).reshape(-1, POSITIONS)
        order = np.argsort(keys, kind="stable")
        edges = np.append(np.flatnonzero(np.diff(keys[order], prepend=keys[order][0] - 1)), len(keys))
        out = []
        for a, b in zip(edges[:-1], edges[1:]):
            members = order[a:b]
            if b - a == 2:
                if (signatures[members[0]] != signatures[members[1]]).sum() <= distance:
                    out.append([ids[members].max(keepdims=True), ids[members].min(keepdims=True)])
            elif b - a > 2:
                own = signatures[members]
                out.append(_stars_of(ids[members], _linked(len(own), lambda k: (own != own[k]).sum(1) <= distance)))
        a, b = (np.concatenate([e[k] for e in out]) if out else np.zeros(0, np.int64) for k in (0, 1))
        found = np.unique(np.column_stack([a, b]), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return close


def _link_sets(percent: int):
    def link(table: pa.Table) -> pa.Table:
        """Links of one cluster (or a pair of its blocks) on full shingle sets."""
        ids = table["id"].to_numpy()
        hashes, first = shingle_sets(table["text"].combine_chunks())
        size = np.diff(first)
        _, shingle = np.unique(hashes, return_inverse=True)
        marked = np.zeros(shingle.max() + 1, dtype=bool)

        def near(k: int) -> np.ndarray:
            own = shingle[first[k]:first[k + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[shingle], first[:-1], dtype=np.int64)
            marked[own] = False
            return 100 * common >= percent * (size + size[k] - common)
        a, b = _stars_of(ids, _linked(len(ids), near))
        return pa.table({"a": a, "b": b})
    return link


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = LINK_PERCENT) -> DataFrame:
    """Per row of ``df``: id, n_shingles and component_id, the smallest id that links lead to (its own included)."""
    ship_code_with_tasks()
    chunk = chunk_positions(percent)
    rows = checkpointed(df.select(F.col(id_col).alias("id"), summary_column(F.col(text_col)).alias("s")).select("id", "s.*"))
    classes = rows.where("n > 0").groupBy("low", "high", "n").agg(F.min_by("signature", "id").alias("signature"), F.min("id").alias("id"))
    classes = checkpointed(classes.where("id is not null"))
    keys = classes.select("id", F.explode(key_column(F.col("signature"), chunk)).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    found = _in_blocks(keys.join(shared, "key"), F.ceil(F.col("members") / BLOCK_DOCUMENTS))
    slots = found.select("id", F.xxhash64("key", "part").alias("slot")).join(classes.select("id", "signature"), "id")
    buckets = F.pmod("slot", F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4))
    close = slots.withColumn("bucket", buckets).groupBy("bucket").applyInArrow(_close_signatures(max_distance(chunk)), _EDGES)
    clusters = connected_components(close)
    members = clusters.join(classes.select("id", "n"), "id")
    sizes = members.groupBy("component").agg(F.sum("n").alias("shingles"))
    dealt = _in_blocks(members.join(sizes, "component"), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = (dealt.select("id", "component", "part").join(texts, "id").groupBy("component", "part").applyInArrow(_link_sets(percent), _EDGES))
    groups = connected_components(links)
    named = classes.join(groups, "id", "left").select("low", "high", "n", F.coalesce("component", "id").alias("component_id"))
    return (rows.select("id", "n", "low", "high").join(named, ["low", "high", "n"], "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
