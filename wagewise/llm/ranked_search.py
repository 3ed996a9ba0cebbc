"""Ranked lexical search: the best documents for each query, found through posting lists cut into blocks of similar documents.

Documents are indexed in slabs of bounded size: for each query term, the
documents of the slab that hold it. A posting list is clustered by document
similarity, and each cluster is a block with a summary: for every term, the
highest part that it gives to the score of any document in the block. The
summary's score for a query is never below that of the block's documents, so a
block is skipped only if it can't reach the query's ``k``-th best document found so far. All others are scored in full.

Terms are runs of letters and digits (anything outside ASCII counts as a
letter), with A to Z in lower case. Their scores grow with their rarity and with their share of a
document, in whole numbers, so results don't depend on how documents are dealt to tasks.

NULL and text without terms match nothing. Repeated documents are ranked one
by one, and a repeated query row counts once. Equal scores follow the document id, a missing one first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.llm.hashing import joined_bytes, lower_ascii, word_bounds, word_hashes
from wagewise.operators.ranking import top_k_per_group
from wagewise.session import checkpointed
from wagewise.sources.workbooks import ship_code_with_tasks

# Queries are searched for in blocks of about so many bytes; only their terms are sent to the tasks.
QUERY_BYTES = 64 << 10
# A slab has at most so many documents, and so many cells of documents by query terms.
SLAB_DOCUMENTS, SLAB_CELLS = 1000, 8 << 20
# Lists up to this length have no blocks; longer ones have about one for so many documents.
BLOCK_DOCUMENTS = 32

_NO_ID = np.iinfo(np.int64).min
_INDEX = "ids array<long>, sizes array<int>, terms array<int>, held array<int>, docs array<int>, times array<int>"
_INDEX_TYPE = pa.schema([("ids", pa.list_(pa.int64())), *[(c, pa.list_(pa.int32())) for c in ("sizes", "terms", "held", "docs", "times")]])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and where each text's terms begin (one more entry closes the last)."""
    data, text_starts = joined_bytes(texts)
    data = lower_ascii(data)
    inside = (data >= 128) | ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122))
    starts, ends, first = word_bounds(data, text_starts, inside)
    return word_hashes(data, starts, ends), first


def _index(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """One row per slab: its documents with their numbers of terms, and the posting lists of the wanted terms end to end."""
    known = np.zeros(1 << 16, dtype=bool)
    known[wanted >> np.uint64(48)] = True
    rows = max(1, min(SLAB_DOCUMENTS, SLAB_CELLS // len(wanted)))

    def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                ids, texts = batch.slice(at, rows).columns
                hashes, first = _terms(texts)
                place = np.flatnonzero(known[hashes >> np.uint64(48)])
                term = np.searchsorted(wanted, hashes[place]).clip(max=len(wanted) - 1)
                same = wanted[term] == hashes[place]
                doc = np.searchsorted(first, place[same], side="right") - 1
                posting, times = np.unique(term[same] * len(ids) + doc, return_counts=True)
                terms, held = np.unique(posting // len(ids), return_counts=True)
                columns = [ids.fill_null(int(_NO_ID)).to_numpy(), np.diff(first), terms, held, posting % len(ids), times]
                yield pa.RecordBatch.from_arrays([pa.array([c.astype(t.type.value_type.to_pandas_dtype())], t.type)
                                                  for c, t in zip(columns, _INDEX_TYPE)], schema=_INDEX_TYPE)
    return documents.mapInArrow(slabs, _INDEX)


class _Slab:
    """The posting lists of one slab, each cut into blocks when a query first needs it."""

    def __init__(self, row: dict, terms: int, documents: int, length: int) -> None:
        sizes, docs, times = (np.array(row[c], dtype=np.int64) for c in ("sizes", "docs", "times"))
        relative = 100 - 25 + 25 * sizes * documents // length
        self.ids, self._terms, ends = np.array(row["ids"], dtype=np.int64), np.array(row["terms"], dtype=np.int64), np.cumsum(row["held"])
        parts = 1_000_000_000 * times // (1000 * times + 12 * relative[docs])
        self._parts = np.zeros((len(sizes), terms), dtype=np.int32)
        self._parts[docs, np.repeat(self._terms, row["held"])] = parts
        self.highest = np.zeros(terms, dtype=np.int64)
        self._lists = dict(zip(self._terms.tolist(), np.split(docs, ends[:-1]))) if len(docs) else {}
        if len(docs):
            self.highest[self._terms] = np.maximum.reduceat(parts, ends - row["held"])
        self._blocks: dict[int, tuple[list[np.ndarray], np.ndarray]] = {}

    def _cluster(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The documents of each block of a list, and the blocks' summaries."""
        docs = self._lists[term]
        rows = self._parts[docs].astype(np.float32)
        nearest = (rows @ rows[::BLOCK_DOCUMENTS].T).argmax(1)
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        return np.split(docs[order], starts[1:]), np.maximum.reduceat(self._parts[docs[order]], starts, axis=0)

    def candidates(self, terms: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """The documents of all blocks whose summary reaches the score ``least``."""
        reach = self.highest[terms] * weights
        order = np.argsort(reach)
        # Documents that only stand in the lowest lists can't reach it either.
        needed = terms[order[np.cumsum(reach[order]) >= least]]
        found = [np.zeros(0, dtype=np.int64)]
        for term in needed[self.highest[needed] > 0].tolist():
            if len(self._lists[term]) <= BLOCK_DOCUMENTS:
                found.append(self._lists[term])
                continue
            if term not in self._blocks:
                self._blocks[term] = self._cluster(term)
            blocks, summaries = self._blocks[term]
            found += [blocks[b] for b in np.flatnonzero(summaries[:, terms] @ weights >= least)]
        return np.unique(np.concatenate(found))

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return self._parts[docs[:, None], terms] @ weights


def _search_block(documents: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame | None:
    """The best documents of every task for each query, by its position in ``queries``; NULL if no document can match."""
    hashes, first = _terms(pa.array([text for _, text in queries], pa.string()))
    wanted = np.unique(hashes)
    if not len(wanted):
        return None
    index = checkpointed(_index(documents, wanted))
    holding = index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).groupBy("t.terms").agg(F.sum("t.held").alias("held"))
    # One row for each term of the queries at most.
    held = np.zeros(len(wanted), dtype=np.int64)
    for term, count in holding.collect():
        held[term] = count
    total = index.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("length"),
                         F.size(F.filter("sizes", lambda n: n > 0)).alias("documents")).agg(F.sum("documents"), F.sum("length")).first()
    if not total[1]:
        return None
    count, length = int(total[0]), int(total[1])
    rarity = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * h + 1))) for h in held.tolist()], dtype=np.int64)
    asked = []
    for a, b in zip(first, first[1:]):
        terms, times = np.unique(np.searchsorted(wanted, hashes[a:b]), return_counts=True)
        asked.append((terms[held[terms] > 0], (times * rarity[terms])[held[terms] > 0]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for batch in batches:
            for at in range(len(batch)):
                slab = _Slab({c: batch.column(c)[at].values.to_numpy() for c in batch.schema.names}, len(rarity), count, length)
                for q, (terms, weights) in enumerate(asked):
                    scores, ids = best[q]
                    docs = slab.candidates(terms, weights, max(1, int(scores[-1]) if len(scores) == k else 1))
                    if len(docs):
                        scores, ids = np.concatenate([scores, slab.scores(docs, terms, weights)]), np.concatenate([ids, slab.ids[docs]])
                        order = np.lexsort((ids, -scores))[:k]
                        best[q] = scores[order], ids[order]
        query = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        scores, ids = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        good = scores > 0
        yield pa.RecordBatch.from_arrays([pa.array(query[good].astype(np.int32)), pa.array(ids[good], mask=ids[good] == _NO_ID), pa.array(scores[good])],
                                         names=["query", "doc_id", "score"])
    return index.mapInArrow(search, "query int, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    Queries are taken in blocks of bounded size, each with its own pass over
    the documents, so any number of queries needs no more memory than one block.
    """
    ship_code_with_tasks()
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    asked = queries.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    blocks = int((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES) + 1
    found = spark.createDataFrame([], "item_id long, query long, doc_id long, score long")
    for block in range(blocks):
        some = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        best = _search_block(texts, some, k)
        if best is not None:
            names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(some)], "query int, item_id long")
            number = (F.col("query") + (block << 32)).alias("query")
            found = found.unionByName(best.join(F.broadcast(names), "query").select("item_id", number, "doc_id", "score"))
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    # Every task sends its best; shares of them are cut first, so that one query's rows never meet in full.
    shares = top_k_per_group(found.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["query", "share"], k, order)
    return top_k_per_group(shares, ["query"], k, order).select("item_id", "rank", "doc_id", "score")
