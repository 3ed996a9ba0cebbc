"""Ranked search against scoring every document for every query in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import SCHEMA, documents
from wagewise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def ranked(rows, queries, k):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in rows if terms(text)]
    length, held = sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, counts in docs:
            m = 100 - 25 + 25 * sum(counts.values()) * len(docs) // length
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in terms(text) if counts[t])
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("slab, block, query_bytes, k", [(1000, 32, 1 << 16, 20), (40, 4, 1 << 16, 3), (25, 2, 900, 20)])
def test_results_equal_scoring_everything(spark, monkeypatch, slab, block, query_bytes, k):
    for name, value in {"SLAB_DOCUMENTS": slab, "BLOCK_DOCUMENTS": block, "QUERY_BYTES": query_bytes}.items():
        monkeypatch.setattr(ranked_search, name, value)
    rows = documents(seed=8)
    queries = [(i, " ".join((rows[i * 5][1] or "").split()[:30])) for i in range(25)]
    queries += [(90, ""), (91, "nowhere"), (92, "the THE the of"), (93, "再見 naïve Élan élan"), (94, "x-ray, 12")]
    asked = spark.createDataFrame([*queries, queries[0], (95, None)], "item_id long, text string")
    found = ranked_search.search(spark.createDataFrame(rows, SCHEMA.replace("source", "rank")).repartition(3), asked, k)
    assert sorted(map(tuple, found.collect())) == ranked(rows, queries, k)


def test_blocks_are_skipped_only_below_the_bound():
    slab = ranked_search._Slab({"ids": list(range(200)), "sizes": [10] * 200, "terms": [0, 1], "held": [200, 100],
                                "docs": [*range(200), *range(100)], "times": [1] * 190 + [5] * 10 + [1] * 100}, 2, 200, 2000)
    terms, weights = np.array([0, 1]), np.array([3, 7])
    every = slab.scores(np.arange(200), terms, weights)
    for least in {1, *every.tolist(), int(every.max()) + 1}:
        assert set(np.flatnonzero(every >= least)) <= set(slab.candidates(terms, weights, least).tolist())
    assert len(slab.candidates(terms, weights, int(every.max()))) < 200


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c"), (4, "")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.search(docs, asked).orderBy("rank").collect()] == [None, 2, 2]
    assert ranked_search.search(docs.limit(0), asked).count() == 0
    assert ranked_search.search(docs, asked.limit(0)).count() == 0
