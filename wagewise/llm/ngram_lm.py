"""Log probabilities of texts under a word n-gram model learnt from the corpus itself.

The model is a trie of two levels: contexts, and the words that follow each.
Both levels and the pointers between them are ascending numbers in Elias-Fano
form (low bytes as they are, high bits as gaps), in a memory-mapped file with a
16-bit code for the smoothed probability of each successor. Look-ups search
the compact form itself: a word is sought only among the successors of its context.

A word that followed its context c times out of n has the probability
(c + m * p) / (n + m), where p is its smoothed frequency as a single word and
m = 2 * n^0.8 stands for how many different words follow a context of that size. The
weight thus depends on n alone, so no task needs to know what others saw of a context.
A code keeps c / (n + m) to within 0.03%.

The trie grows with the corpus and never stands in one place: contexts are dealt out by
hash, each task builds the trie of its share and answers what the documents
ask about it, so scoring covers the whole corpus. Contexts with more than
``PART_TOKENS`` tokens are dealt out in parts by the following word.

Texts are lower-cased (A to Z) and end with an end token, which is also the context of the
first word. NULL and empty texts are that token alone.
"""

from __future__ import annotations

import tempfile
from typing import IO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wagewise.llm.cells import CELL, ROW, Distinct, bucket_edges, column_of, deal_into_cells
from wagewise.llm.hashing import joined_bytes, lower_ascii, mix, word_bounds, word_hashes

ADDED_COUNT = 0.1
PART_TOKENS = 200_000
_END = np.uint64(0x5DEECE66D1234567)

CODES_PER_DECADE = 4096

_WORDS = "bucket long, cell long, keys binary, counts binary"
_TOTALS = "cell long, bucket long, totals binary, tokens long, words long"
_PAIRS = "bucket long, cell long, keys binary, checks binary, counts binary, totals binary"
_ANSWERS = "cell long, bucket long, codes binary"


class EliasFano:
    """Ascending numbers: whole low bytes, and the high parts as a bit vector of gaps, where each number is a one after as many zeros as its high part says."""

    def __init__(self, values: np.ndarray) -> None:
        top, self.count = (int(values[-1]) if len(values) else 0), len(values)
        self.low_bytes = min(8, max(0, (top // max(1, self.count)).bit_length() + 7) // 8)
        high = self._high(values).astype(np.int64)
        self.top = int(high[-1]) if len(values) else 0
        bits = np.zeros(-(-(self.top + self.count + 1) // 64) * 64, dtype=np.uint8)
        bits[high + np.arange(self.count)] = 1
        self.bits = np.packbits(bits)
        self.low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.low_bytes].ravel()
        # How many ones stand before each 64 bits, which is where a search enters the bit vector.
        self.ones = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])

    def _high(self, values: np.ndarray) -> np.ndarray:
        return values >> np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.zeros(len(values), np.uint64)

    def map_into(self, file: IO[bytes]) -> None:
        """Move the numbers into a file and read them from there on."""
        self.bits, self.low = mapped(file, self.bits), mapped(file, self.low)

    def _select(self, nth: np.ndarray, ones: bool) -> np.ndarray:
        """Where the nth one (or zero) stands in the bit vector, counted from 0."""
        before = self.ones if ones else 64 * np.arange(len(self.ones)) - self.ones
        block = np.searchsorted(before, nth, "right") - 1
        octets = self.bits.reshape(-1, 8)[block]
        octets = octets if ones else ~octets
        left = (nth - before[block])[:, None]
        counts = np.cumsum(np.bitwise_count(octets), axis=1, dtype=np.int64)
        octet = (counts <= left).sum(axis=1, keepdims=True)
        left -= np.where(octet > 0, np.take_along_axis(counts, np.maximum(octet - 1, 0), 1), 0)
        within = np.cumsum(np.unpackbits(np.take_along_axis(octets, octet, 1), axis=1), axis=1, dtype=np.int64)
        return 64 * block + 8 * octet[:, 0] + (within <= left).sum(axis=1)

    def _low_at(self, places: np.ndarray) -> np.ndarray:
        low = np.zeros((len(places), 8), dtype=np.uint8)
        low[:, :self.low_bytes] = self.low.reshape(self.count, self.low_bytes)[places]
        return low.view("<u8").ravel()

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        high = (self._select(places, True) - places).astype(np.uint64)
        return self._low_at(places) | (high << np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.uint64(0))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each of ``values``, -1 where it is missing. Only numbers with the same high part are compared."""
        high = self._high(values)
        within = high <= np.uint64(self.top) if self.count else np.zeros(len(values), bool)
        out = np.full(len(values), -1)
        high, kind = np.unique(high[within].astype(np.int64), return_inverse=True)
        sought = values[within] & np.uint64((1 << 8 * self.low_bytes) - 1)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)[kind]
        end = (self._select(high, False) - high)[kind]
        stop = end.copy()
        unsure = np.flatnonzero(start < stop)
        while len(unsure):
            middle = (start[unsure] + stop[unsure]) // 2
            less = self._low_at(middle) < sought[unsure]
            start[unsure[less]], stop[unsure[~less]] = middle[less] + 1, middle[~less]
            unsure = unsure[start[unsure] < stop[unsure]]
        there = start < end
        there[there] = self._low_at(start[there]) == sought[there]
        out[within] = np.where(there, start, -1)
        return out


def mapped(file: IO[bytes], values: np.ndarray) -> np.ndarray:
    """The same values, read from the end of ``file``."""
    if not len(values):
        return values
    at = file.seek(0, 2)
    file.write(values.tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", at, values.shape)


def other_words(totals: np.ndarray) -> np.ndarray:
    """The weight of single-word frequencies after a context that occurs ``totals`` times, in tokens."""
    return 2 * totals.astype(float) ** 0.8


def codes_of(shares: np.ndarray) -> np.ndarray:
    """Codes from 1 on for numbers above 0 and up to 1, in equal steps of their logarithm."""
    return np.minimum(np.rint(-np.log10(shares) * CODES_PER_DECADE) + 1, 65535).astype(np.uint16)


def shares_of(codes: np.ndarray) -> np.ndarray:
    """The numbers behind codes; 0 behind code 0."""
    return np.where(codes > 0, 10 ** ((1 - codes.astype(float)) / CODES_PER_DECADE), 0)


class NgramTrie:
    """Contexts and their successors, from distinct ascending (context, word) pairs with their codes. Words are 32-bit numbers."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, codes: np.ndarray) -> None:
        fresh = np.ones(len(contexts), dtype=bool)
        fresh[1:] = contexts[1:] != contexts[:-1]
        self.contexts = EliasFano(contexts[fresh])
        self.pointers = EliasFano(np.append(np.flatnonzero(fresh), len(contexts)).astype(np.uint64))
        # Successors are numbered relative to their context's rank, which makes the level ascend.
        rank = (np.cumsum(fresh) - 1).astype(np.uint64)
        self.successors = EliasFano((rank << np.uint64(32)) | words.astype(np.uint64))
        self._file = tempfile.TemporaryFile()
        for level in (self.contexts, self.pointers, self.successors):
            level.map_into(self._file)
        self.codes = mapped(self._file, codes)

    def look_up(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The code of each word after its context, 0 where it never followed."""
        distinct, kind = np.unique(contexts, return_inverse=True)
        rank, out = self.contexts.find(distinct)[kind], np.zeros(len(contexts), np.uint16)
        known = np.flatnonzero(rank >= 0)
        place = self.successors.find((rank[known].astype(np.uint64) << np.uint64(32)) | words[known].astype(np.uint64))
        out[known[place >= 0]] = self.codes[place[place >= 0]]
        return out

    def followers(self, contexts: np.ndarray) -> np.ndarray:
        """How many different words follow each context."""
        rank, out = self.contexts.find(contexts), np.zeros(len(contexts), np.int64)
        known = rank[rank >= 0]
        out[rank >= 0] = self.pointers.at(known + 1) - self.pointers.at(known)
        return out


def parts_of(total: np.ndarray) -> np.ndarray:
    """Into how many parts a context is dealt out."""
    return total // PART_TOKENS + 1


def part_keys(contexts: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The keys under which parts of contexts are dealt out."""
    return mix(contexts + parts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Tokens:
    """The tokens of one cell's documents, each text closed by the end token."""

    def __init__(self, table: pa.Table, text_col: str, train_col: str) -> None:
        data, texts = joined_bytes(column_of(table, text_col))
        data = lower_ascii(data)
        starts, ends, first = word_bounds(data, texts)
        self.size = np.diff(first) + 1
        self.text = np.repeat(np.arange(len(self.size)), self.size)
        self.tokens = np.full(len(self.text), _END, dtype=np.uint64)
        self.tokens[np.arange(len(starts)) + np.repeat(np.arange(len(self.size)), self.size - 1)] = word_hashes(data, starts, ends)
        train = column_of(table, train_col).combine_chunks().fill_null(False).to_numpy(zero_copy_only=False)
        self.train = train[self.text]
        self.words = Distinct(self.tokens, np.zeros(len(self.tokens), np.uint8))

    def contexts(self) -> np.ndarray:
        return np.concatenate([[_END], self.tokens[:-1]])

    def pairs(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, Distinct]:
        """Tokens whose context is known to the model, how often it occurs, and the distinct (context part, word) pairs."""
        seen = np.concatenate([totals[self.words.kind[-1:]], totals[self.words.kind[:-1]]])  # a cell's last token is an end
        asked = np.flatnonzero(seen > 0)
        word = (self.tokens[asked] >> np.uint64(32)).astype(np.uint32)
        part = word.astype(np.uint64) % parts_of(seen[asked]).astype(np.uint64)
        return asked, seen[asked], Distinct(part_keys(self.contexts()[asked], part), word)


def _sent(cell: int, buckets: int, schema: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """A row for each bucket that any of the ascending keys falls into, with its share of every column, compressed."""
    edges, columns = bucket_edges(keys, buckets), {"keys": keys} | columns
    rows = [{"bucket": int(b), "cell": cell} | {name: _compressed(values[edges[b]:edges[b + 1]]) for name, values in columns.items()}
            for b in np.flatnonzero(np.diff(edges))]
    return pa.Table.from_pylist(rows, schema=_arrow(schema))


def _compressed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _received(table: pa.Table) -> list[dict]:
    return [{name: zstandard.decompress(value) if isinstance(value, bytes) else value for name, value in row.items()} for row in table.to_pylist()]


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, pa.int64() if kind == "long" else pa.binary()) for name, kind in (c.split() for c in schema.split(", "))])


def _gathered(rows: list[dict], **kinds: type) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(r[name], kind) for r in rows]) for name, kind in kinds.items()]


def _split(rows: list[dict], values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(r["keys"]) // 8 for r in rows])[:-1])


def _count_words(table: pa.Table) -> pa.Table:
    """How often each word of a bucket occurs in the training texts; the first row also has the bucket's sums."""
    rows = _received(table)
    keys, counts = _gathered(rows, keys=np.uint64, counts=np.int64)
    _, kind = np.unique(keys, return_inverse=True)
    totals = np.bincount(kind, weights=counts).astype(np.int64)
    sums = [(int(totals.sum()), int((totals > 0).sum())), *[(0, 0)] * (len(rows) - 1)]
    return pa.Table.from_pylist([{"cell": r["cell"], "bucket": r["bucket"], "totals": _compressed(t), "tokens": tokens, "words": words}
                                 for r, t, (tokens, words) in zip(rows, _split(rows, totals[kind]), sums)], schema=_arrow(_TOTALS))


def _ask_trie(table: pa.Table) -> pa.Table:
    """Build the trie of a bucket's contexts and look up every pair that the cells sent."""
    rows = _received(table)
    keys, checks, counts, totals = _gathered(rows, keys=np.uint64, checks=np.uint32, counts=np.uint32, totals=np.int64)
    pairs = Distinct(keys, checks)
    seen, whole = np.bincount(pairs.kind, weights=counts), totals[pairs.at]
    learnt = seen > 0
    trie = NgramTrie(pairs.keys[learnt], pairs.checks[learnt], codes_of((seen / (whole + other_words(whole)))[learnt]))
    codes = trie.look_up(pairs.keys, pairs.checks)
    return pa.Table.from_pylist([{"cell": r["cell"], "bucket": r["bucket"], "codes": _compressed(c)} for r, c in zip(rows, _split(rows, codes[pairs.kind]))],
                                schema=_arrow(_ANSWERS))


def score_texts(df: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` with n_tokens, n_known, train_tokens, base_score and score (columns of these names are replaced).

    The model learns from the rows where ``train_col`` is true. base_score is
    the log10 probability by single words alone, score the model's.
    """
    cells = deal_into_cells(df, id_col, text_col)
    buckets, by_cell = cells.count, cells.rows.groupBy(CELL)

    def send_words(table: pa.Table) -> pa.Table:
        t = _Tokens(table, text_col, train_col)
        counts = np.bincount(t.words.kind, weights=t.train, minlength=len(t.words.keys)).astype(np.int64)
        return _sent(table[CELL][0].as_py(), buckets, _WORDS, t.words.keys, counts=counts)

    words = by_cell.applyInArrow(send_words, _WORDS).groupBy("bucket").applyInArrow(_count_words, _TOTALS)

    def send_pairs(table: pa.Table, answers: pa.Table) -> pa.Table:
        t = _Tokens(table, text_col, train_col)
        asked, totals, pairs = t.pairs(t.words.answered(_received(answers), "totals", np.int64, buckets))
        counts = np.bincount(pairs.kind, weights=t.train[asked], minlength=len(pairs.keys)).astype(np.uint32)
        return _sent(table[CELL][0].as_py(), buckets, _PAIRS, pairs.keys, checks=pairs.checks, counts=counts, totals=totals[pairs.at])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        t, told = _Tokens(table, text_col, train_col), _received(answers)
        counted = [r for r in told if r["totals"] is not None]
        totals, tokens, vocabulary = t.words.answered(counted, "totals", np.int64, buckets), counted[0]["tokens"], counted[0]["words"]
        asked, whole, pairs = t.pairs(totals)
        codes = pairs.answered([r for r in told if r["codes"] is not None], "codes", np.uint16, buckets)[pairs.kind]
        count, others = totals[t.words.kind], other_words(whole)
        base = (count + ADDED_COUNT) / (tokens + ADDED_COUNT * (vocabulary + 1))
        model = base.copy()
        model[asked] = np.minimum(1, shares_of(codes) + others / (whole + others) * base[asked])
        per_text = [np.bincount(t.text, weights=w, minlength=len(t.size)) for w in (count > 0, np.log10(base), np.log10(model))]
        return pa.table({ROW: table[ROW], "n_tokens": t.size, "n_known": per_text[0].astype(np.int64),
                         "train_tokens": np.full(len(t.size), tokens), "base_score": per_text[1], "score": per_text[2]})

    pairs = by_cell.cogroup(words.groupBy(CELL)).applyInArrow(send_pairs, _PAIRS).groupBy("bucket").applyInArrow(_ask_trie, _ANSWERS)
    sums = {name: words.agg(F.sum(name)).scalar() for name in ("tokens", "words")}
    answers = words.withColumns(sums).unionByName(pairs, allowMissingColumns=True)
    added = [*[StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")], StructField("base_score", DoubleType()), StructField("score", DoubleType())]
    result = by_cell.cogroup(answers.groupBy(CELL)).applyInArrow(score, StructType([StructField(ROW, cells.rows.schema[ROW].dataType), *added]))
    names = {f.name for f in added}
    return result.select(*[F.col(ROW)[c].alias(c) for c in df.columns if c.lower() not in names], *[f.name for f in added])
