"""Removal of byte strings that already occurred earlier in a corpus.

A string of ``length`` bytes that also begins earlier (at a smaller id, or
before it in the same document) is removed; overlaps count. Strings never cross
documents and are judged on the input.

Sorting every suffix of a corpus moves many times its size, so only sampled suffixes are
compared, and the places between them follow from those:

1. **Sample.** Of the half-length strings inside a window, the one with the
   smallest hash is its anchor (the first of equals). Equal windows have equal
   anchors at the same offset, and neighbouring windows mostly share one: about one byte in 25 is an anchor.
2. **Compare runs.** The windows that share an anchor form a run. Runs with the
   same anchor and the same bytes are equal in all their windows, so all but the
   earliest go at once.
3. **Compare windows** only where an anchor's runs differ, at the edges of
   repeated passages, and there among the earliest run of each kind.

Hashes travel packed between cells of documents (see ``cells``); groups of any
size cost each cell one entry. NULL and empty texts have no bytes. Rows that
share an id are ordered by their text's hash; a NULL id comes last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wagewise.llm.cells import CELL, ROW, Distinct, bucket_edges, column_of, deal_into_cells
from wagewise.llm.hashing import Rolling, byte_values, covered, joined_bytes, mix, within_texts

LENGTH = 100

_SENT = "bucket long, cell long, n int, keys binary, checks binary, ids binary"
_SENT_TYPE = pa.schema([("bucket", pa.int64()), ("cell", pa.int64()), ("n", pa.int32()), ("keys", pa.binary()), ("checks", pa.binary()), ("ids", pa.binary())])
_FOUND = "cell long, bucket long, codes binary"
_FOUND_TYPE = pa.schema([("cell", pa.int64()), ("bucket", pa.int64()), ("codes", pa.binary())])
# What a bucket says about an entry: it also occurs earlier; or it is the earliest, but its key has other contents too.
_EARLIER, _DIFFERS = 1, 2


def first_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """For each window of ``span`` values, the offset of its smallest value (the first of equals)."""
    offset, width = np.zeros(len(values), dtype=np.uint8), 1
    while width < span:
        step = min(width, span - width)
        right = values[step:] < values[:-step]
        offset = np.where(right, offset[step:] + np.uint8(step), offset[:-step])
        values = np.minimum(values[step:], values[:-step])
        width += step
    return offset


class _Runs:
    """One cell's documents in id order, their windows, and the runs of windows that share an anchor."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, length: int) -> None:
        ids = column_of(table, id_col).combine_chunks()
        data, texts = joined_bytes(column_of(table, text_col))
        whole = Rolling(byte_values(data)).of(texts[:-1], texts[1:])
        numbers = ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        order = np.lexsort((whole, numbers, ~ids.is_valid().to_numpy(zero_copy_only=False)))
        self.table, self.ids, self.length = table.take(pa.array(order)), numbers[order], length
        self.data, self.texts = joined_bytes(column_of(self.table, text_col))
        self.hashes, self.checks = Rolling(byte_values(self.data)), Rolling(byte_values(self.data), 1)
        half = length // 2
        self.windows = np.flatnonzero(within_texts(self.texts, len(self.data), length))
        grams = self.hashes.windows(half)
        anchor = self.windows
        if len(self.windows):
            anchor = self.windows + first_minimum(grams, length - half + 1)[self.windows]
        fresh = np.flatnonzero(np.diff(anchor, prepend=-1))
        self.begin, self.count = self.windows[fresh], np.diff(np.append(fresh, len(anchor)))
        key, end = grams[anchor[fresh]], self.begin + self.count - 1 + length
        shape = mix((anchor[fresh] - self.begin).astype(np.uint64) * np.uint64(1 << 20) + self.count.astype(np.uint64))
        self.kinds = Distinct(key, (self.checks.of(self.begin, end) ^ shape).astype(np.uint32))

    def documents(self, places: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.texts, places, side="right") - 1]

    def starts(self, runs: np.ndarray) -> np.ndarray:
        """The windows of the marked runs."""
        return self.windows[np.repeat(runs, self.count)]

    def judge(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur earlier as whole runs, and those left to be compared one by one."""
        code = codes[self.kinds.kind]
        gone = ~self.kinds.first | (code == _EARLIER)
        return self.starts(gone), self.starts(~gone & (code == _DIFFERS))

    def one_by_one(self, starts: np.ndarray) -> Distinct:
        ends = starts + self.length
        return Distinct(self.hashes.of(starts, ends), self.checks.of(starts, ends).astype(np.uint32))


def _send(entries: Distinct, cell: int, documents: np.ndarray, buckets: int) -> pa.Table:
    edges, rows = bucket_edges(entries.keys, buckets), []
    for b in np.flatnonzero(np.diff(edges)):
        part = slice(edges[b], edges[b + 1])
        rows.append({"bucket": int(b), "cell": cell, "n": int(edges[b + 1] - edges[b]), "keys": entries.keys[part].tobytes(),
                     "checks": entries.checks[part].tobytes(), "ids": documents[part].tobytes()})
    return pa.Table.from_pylist(rows, schema=_SENT_TYPE)


def _find_earliest(table: pa.Table) -> pa.Table:
    """For each entry of a bucket: does it occur at an earlier document of another cell?"""
    rows = table.to_pylist()
    keys, checks, ids = (np.concatenate([np.frombuffer(r[c], kind) for r in rows]) for c, kind in (("keys", np.uint64), ("checks", np.uint32), ("ids", np.int64)))
    order = np.lexsort((np.repeat([r["cell"] for r in rows], [r["n"] for r in rows]), ids, checks, keys))
    new_key = np.ones(len(keys), dtype=bool)
    new_key[1:] = keys[order][1:] != keys[order][:-1]
    fresh = new_key.copy()
    fresh[1:] |= checks[order][1:] != checks[order][:-1]
    group = np.cumsum(new_key) - 1
    differs = np.bincount(group, weights=fresh)[group] > 1
    codes = np.empty(len(keys), dtype=np.uint8)
    codes[order] = np.where(~fresh, _EARLIER, np.where(differs, _DIFFERS, 0))
    parts = np.split(codes, np.cumsum([r["n"] for r in rows])[:-1])
    return pa.Table.from_pylist([{"cell": r["cell"], "bucket": r["bucket"], "codes": c.tobytes()} for r, c in zip(rows, parts) if c.any()], schema=_FOUND_TYPE)


def remove_earlier_strings(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """The rows of ``df`` with n_bytes, n_removed, n_spans (removed stretches) and kept_bytes (columns of these names are replaced).

    What is kept may end or begin inside a character, so it is returned as bytes. ``id_col`` holds integers.
    """
    cells = deal_into_cells(df, id_col, text_col)
    buckets, by_cell = cells.count, cells.rows.groupBy(CELL)

    def send_runs(table: pa.Table) -> pa.Table:
        runs = _Runs(table, id_col, text_col, length)
        return _send(runs.kinds, table[CELL][0].as_py(), runs.documents(runs.begin[runs.kinds.at]), buckets)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return _SENT_TYPE.empty_table()
        runs = _Runs(table, id_col, text_col, length)
        _, open_windows = runs.judge(runs.kinds.answered(answers.to_pylist(), "codes", np.uint8, buckets))
        single = runs.one_by_one(open_windows)
        return _send(single, table[CELL][0].as_py(), runs.documents(open_windows[single.at]), buckets)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        runs = _Runs(table, id_col, text_col, length)
        told = answers.to_pylist()
        gone, open_windows = runs.judge(runs.kinds.answered([r for r in told if r["runs"]], "codes", np.uint8, buckets))
        single = runs.one_by_one(open_windows)
        earlier = single.answered([r for r in told if not r["runs"]], "codes", np.uint8, buckets)[single.kind] == _EARLIER
        out = covered(np.concatenate([gone, open_windows[earlier | ~single.first]]), length, len(runs.data))
        begins = out.copy()
        begins[1:] &= ~out[:-1]
        inner = runs.texts[:-1][runs.texts[:-1] < len(out)]
        begins[inner] = out[inner]
        removed, spans, kept = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[runs.texts] for x in (out, begins, ~out))
        data = pa.BinaryArray.from_buffers(pa.binary(), len(runs.ids), [None, pa.py_buffer(kept.astype(np.int32).tobytes()), pa.py_buffer(runs.data[~out].tobytes())])
        return pa.table({ROW: runs.table[ROW], "n_bytes": np.diff(runs.texts), "n_removed": np.diff(removed), "n_spans": np.diff(spans), "kept_bytes": data})

    of_runs = by_cell.applyInArrow(send_runs, _SENT).groupBy("bucket").applyInArrow(_find_earliest, _FOUND)
    of_windows = by_cell.cogroup(of_runs.groupBy(CELL)).applyInArrow(send_windows, _SENT).groupBy("bucket").applyInArrow(_find_earliest, _FOUND)
    answers = of_runs.withColumn("runs", F.lit(True)).union(of_windows.withColumn("runs", F.lit(False)))
    added = [*[StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")], StructField("kept_bytes", BinaryType())]
    result = by_cell.cogroup(answers.groupBy(CELL)).applyInArrow(remove, StructType([StructField(ROW, cells.rows.schema[ROW].dataType), *added]))
    names = {f.name for f in added}
    return result.select(*[F.col(ROW)[c].alias(c) for c in df.columns if c.lower() not in names], *[f.name for f in added])
