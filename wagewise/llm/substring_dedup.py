"""Removal of word passages that occur more than once in a corpus.

A passage of ``window`` words that begins anywhere else too, in the same or
another document, is removed wherever it stands. Finding them takes three steps:

1. **Index and probe.** Each document is cut into non-overlapping blocks of
   half a window. Any window holds at least one whole block, so a repeated
   window always shows as a rolling half-window equal to an indexed block.
   Every rolling half-window of the corpus is looked up.
2. **Extend.** Around each hit, the whole windows that contain it are compared
   by 96 bits of hash; adjoining repeated windows make up the maximal repeats.
3. **Remove** every word that a repeated window covers.

Hashes travel packed (see ``cells``): four bytes per rolling half-window, and
twelve for each window near a hit. No pairs of documents are formed, so a
passage shared by a million documents costs no more than any other text.

NULL and empty texts have no words. Rows repeated whole count as separate
documents. Documents shorter than a window are kept whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wagewise.llm.cells import (CELL, ROW, bucket_edges, column_of, deal_into_cells, packed, text_array, unpacked)
from wagewise.llm.hashing import Rolling, covered, joined_bytes, within_texts, word_bounds, word_hashes

WINDOW = 35

_PROBES = "bucket long, cell long, n int, keys binary, indexed binary, multiple binary"
_HITS = "cell long, bucket long, n int, hits binary"
_WINDOWS = "bucket long, cell long, n int, keys binary, checks binary, multiple binary"
_REPEATED = "cell long, keys binary"


class _Words:
    """The words of one cell's documents and the hashes of their windows."""

    def __init__(self, table: pa.Table, text_col: str) -> None:
        self.data, self.texts = joined_bytes(column_of(table, text_col))
        self.starts, self.ends, self.first = word_bounds(self.data, self.texts)
        self.hashes = word_hashes(self.data, self.starts, self.ends)

    def windows(self, size: int, seed: int = 0) -> np.ndarray:
        return Rolling(self.hashes, seed).windows(size)

    def inside(self, size: int) -> np.ndarray:
        return within_texts(self.first, len(self.starts), size)

    def half_windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the rolling half-windows."""
        at = np.flatnonzero(self.inside(size))
        return at, self.windows(size)[at]


def _probe(text_col: str, half: int, buckets: int):
    def probe(table: pa.Table) -> pa.Table:
        words = _Words(table, text_col)
        at, hashes = words.half_windows(half)
        keys, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        offset = at - np.repeat(words.first[:-1], np.diff(words.first))[at]
        indexed = np.zeros(len(keys), dtype=bool)
        indexed[inverse[offset % half == 0]] = True
        edges, cell, rows = bucket_edges(keys, buckets), table[CELL][0].as_py(), []
        for b in np.flatnonzero(np.diff(edges)):
            part = slice(edges[b], edges[b + 1])
            rows.append({"bucket": int(b), "cell": cell, "n": int(edges[b + 1] - edges[b]),
                         "keys": keys[part].astype(np.uint32).tobytes(),
                         "indexed": packed(indexed[part]), "multiple": packed(counts[part] > 1)})
        return pa.Table.from_pylist(rows, schema=_arrow(_PROBES))
    return probe


def _look_up(table: pa.Table) -> pa.Table:
    """Which keys of a bucket equal an indexed block and stand at more than one place."""
    rows = table.to_pylist()
    keys = np.concatenate([np.frombuffer(r["keys"], np.uint32) for r in rows])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    hit = counts > 1
    hit[inverse[np.concatenate([unpacked(r["multiple"], r["n"]) for r in rows])]] = True
    known = np.zeros(len(counts), dtype=bool)
    known[inverse[np.concatenate([unpacked(r["indexed"], r["n"]) for r in rows])]] = True
    found, out, at = (hit & known)[inverse], [], 0
    for r in rows:
        part = found[at:at + r["n"]]
        at += r["n"]
        if part.any():
            out.append({"cell": r["cell"], "bucket": r["bucket"], "n": r["n"], "hits": packed(part)})
    return pa.Table.from_pylist(out, schema=_arrow(_HITS))


def _extend(text_col: str, window: int, half: int, buckets: int):
    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return _arrow(_WINDOWS).empty_table()
        words = _Words(table, text_col)
        at, hashes = words.half_windows(half)
        keys, inverse = np.unique(hashes, return_inverse=True)
        edges, hit = bucket_edges(keys, buckets), np.zeros(len(keys), dtype=bool)
        for r in answers.to_pylist():
            hit[edges[r["bucket"]]:edges[r["bucket"] + 1]] = unpacked(r["hits"], r["n"])
        inside = words.inside(window)
        # A window holds the hit at p if it begins between p - (window - half) and p.
        reach = window - half
        near = covered(at[hit[inverse]], reach + 1, len(words.starts) + reach)[reach:reach + len(inside)]
        starts = np.flatnonzero(near & inside)
        keys, one, counts = np.unique(words.windows(window)[starts], return_index=True, return_counts=True)
        checks = words.windows(window, 1)[starts][one].astype(np.uint32)
        edges, cell, rows = bucket_edges(keys, buckets), table[CELL][0].as_py(), []
        for b in np.flatnonzero(np.diff(edges)):
            part = slice(edges[b], edges[b + 1])
            rows.append({"bucket": int(b), "cell": cell, "n": int(edges[b + 1] - edges[b]),
                         "keys": keys[part].tobytes(), "checks": checks[part].tobytes(),
                         "multiple": packed(counts[part] > 1)})
        return pa.Table.from_pylist(rows, schema=_arrow(_WINDOWS))
    return extend


def _confirm(table: pa.Table) -> pa.Table:
    """The windows of a bucket that stand at more than one place, back to the cells that have them."""
    rows = table.to_pylist()
    keys = np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in rows])
    checks = np.concatenate([np.frombuffer(r["checks"], np.uint32) for r in rows])
    order = np.lexsort((checks, keys))
    same = (keys[order][1:] == keys[order][:-1]) & (checks[order][1:] == checks[order][:-1])
    repeated = np.concatenate([unpacked(r["multiple"], r["n"]) for r in rows])
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    out, at = [], 0
    for r in rows:
        part = slice(at, at + r["n"])
        at += r["n"]
        if repeated[part].any():
            out.append({"cell": r["cell"], "keys": keys[part][repeated[part]].tobytes()})
    return pa.Table.from_pylist(out, schema=_arrow(_REPEATED))


def _remove(text_col: str, window: int, keep_layout: bool):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(table, text_col)
        total = len(words.starts)
        gone = np.zeros(total, dtype=bool)
        if len(answers):
            known = np.sort(np.concatenate([np.frombuffer(k, np.uint64) for k in answers["keys"].to_pylist()]))
            at = np.flatnonzero(words.inside(window))
            mine = words.windows(window)[at]
            place = np.minimum(np.searchsorted(known, mine), len(known) - 1)
            gone = covered(at[known[place] == mine], window, total)
        per_text = np.concatenate([[0], np.cumsum(gone, dtype=np.int64)])[words.first]
        text = (_without if keep_layout else _joined)(words, gone)
        return pa.table({ROW: table[ROW], "n_words": np.diff(words.first), "n_removed": np.diff(per_text), "kept_text": text})
    return remove


def _without(words: _Words, gone: np.ndarray) -> pa.Array:
    """The texts with each removed word and the white space after it cut out."""
    text_end = np.repeat(words.texts[1:], np.diff(words.first))
    until = np.minimum(np.append(words.starts[1:], len(words.data)), text_end)
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(edge, words.starts[gone], 1)
    np.add.at(edge, until[gone], -1)
    return text_array(words.data, np.cumsum(edge[:-1], dtype=np.int8) == 0, words.texts)


def _joined(words: _Words, gone: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    kept = np.flatnonzero(~gone)
    text = np.repeat(np.arange(len(words.texts) - 1), np.diff(words.first))[kept]
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[words.starts[kept]] += 1
    edge[words.ends[kept]] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8) > 0
    # Another word of the same text follows, so the byte after this one is white space.
    spaces = words.ends[kept[:-1][text[1:] == text[:-1]]]
    data = words.data.copy()
    data[spaces], keep[spaces] = 32, True
    return text_array(data, keep, words.texts)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                             keep_layout: bool = True) -> DataFrame:
    """The rows of ``df`` with n_words, n_removed and kept_text (columns of these names are replaced).

    With ``keep_layout`` the kept text has its own white space, and texts
    without repeats stay as they are; else its words are joined by one space.
    """
    half = (window + 1) // 2
    cells = deal_into_cells(df, id_col, text_col)
    by_cell = cells.rows.groupBy(CELL)
    hits = by_cell.applyInArrow(_probe(text_col, half, cells.count), _PROBES).groupBy("bucket").applyInArrow(_look_up, _HITS)
    windows = by_cell.cogroup(hits.groupBy(CELL)).applyInArrow(_extend(text_col, window, half, cells.count), _WINDOWS)
    repeated = windows.groupBy("bucket").applyInArrow(_confirm, _REPEATED)
    added = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    schema = StructType([StructField(ROW, cells.rows.schema[ROW].dataType), *added])
    out = by_cell.cogroup(repeated.groupBy(CELL)).applyInArrow(_remove(text_col, window, keep_layout), schema)
    names = {f.name.lower() for f in added}
    return out.select(*[F.col(ROW)[c].alias(c) for c in df.columns if c.lower() not in names], *[f.name for f in added])
