"""Documents dealt into cells of bounded size, and hashes exchanged between cells through buckets.

Corpus-wide questions about windows of text ("does this one occur anywhere
else?") need far more hashes than documents. One row per window would cost
several times the corpus in shuffle, so each cell packs its distinct hashes
into one row per bucket of the hash space, a bucket compares what all cells
sent, and the answer goes back to the cells that asked. A hash that fills a
third of the corpus arrives at most once from each cell.

The cells of a corpus are one shuffle that Spark reuses for every later look
at the same documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.sources.workbooks import ship_code_with_tasks

CELL_BYTES = 4 << 20
CELL, ROW = "cell", "row"


@dataclass(frozen=True)
class Cells:
    """``rows`` has the columns cell and row (all input columns as one struct); ``count`` is how many cells there are."""

    rows: DataFrame
    count: int


def deal_into_cells(df: DataFrame, id_col: str, text_col: str, cell_bytes: int = CELL_BYTES) -> Cells:
    """Deal documents by a hash of id and text, so that copies of one text spread over all cells.

    The number of cells follows the total size of the texts, so a cell stays
    near ``cell_bytes`` at every scale (a longer document is a cell's largest
    part, never split).
    """
    ship_code_with_tasks()
    total = df.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    count = int(total // cell_bytes) + 1
    cell = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(count))
    return Cells(df.select(cell.alias(CELL), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW)), count)


def column_of(table: pa.Table, name: str) -> pa.ChunkedArray:
    """One input column out of the packed rows of a cell."""
    return pc.struct_field(table[ROW], [name])


def bucket_edges(sorted_keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in ascending 64-bit keys; buckets are equal ranges of the hash space."""
    inner = ((np.arange(1, buckets, dtype=np.uint64) << np.uint64(32)) // np.uint64(buckets)) << np.uint64(32)
    return np.concatenate([[0], np.searchsorted(sorted_keys, inner), [len(sorted_keys)]]).astype(np.int64)


class Distinct:
    """Entries (key, check) in order of place: the distinct ones ascending, each entry's kind, and whether it is the first of it."""

    def __init__(self, keys: np.ndarray, checks: np.ndarray) -> None:
        order = np.lexsort((checks, keys))
        fresh = np.ones(len(keys), dtype=bool)
        fresh[1:] = (keys[order][1:] != keys[order][:-1]) | (checks[order][1:] != checks[order][:-1])
        self.kind = np.empty(len(keys), dtype=np.int64)
        self.kind[order] = np.cumsum(fresh) - 1
        self.at = order[fresh]
        self.first = np.zeros(len(keys), dtype=bool)
        self.first[self.at] = True
        self.keys, self.checks = keys[self.at], checks[self.at]

    def answered(self, answers: list[dict], field: str, kind: type, buckets: int) -> np.ndarray:
        """What the buckets said about each distinct entry; 0 where they said nothing."""
        edges, out = bucket_edges(self.keys, buckets), np.zeros(len(self.keys), dtype=kind)
        for r in answers:
            out[edges[r["bucket"]]:edges[r["bucket"] + 1]] = np.frombuffer(r[field], kind)
        return out


def packed(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpacked(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)


def text_array(data: np.ndarray, keep: np.ndarray, text_starts: np.ndarray) -> pa.Array:
    """Texts made of the bytes marked in ``keep``, one for each stretch of ``text_starts``."""
    before = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])
    return pa.StringArray.from_buffers(len(text_starts) - 1, pa.py_buffer(before[text_starts].astype(np.int32).tobytes()),
                                       pa.py_buffer(data[keep].tobytes()))
