"""Benchmark passages in a corpus, found even where a fifth of their words was changed, added or dropped.

Stretches of documents and benchmark items are embedded by CGK walks: a random
walk over the words repeats or skips them, so that texts
at a small edit distance mostly give the same output, step by step. Edit
distance becomes Hamming distance, for which sampling a few steps is a
locality-sensitive hash. Walks start all over an item, so that edits bunched in one
part of it leave the walks of the others alone. Where a document and an item agree in the sampled steps of
any of the walks, they are compared exactly, by the edit distance in words between
the item and the best-fitting stretch of the document.

Windows that share too few pairs of neighbouring words with the benchmark to
be within that distance are passed over first; this loses nothing, since each
edit breaks two pairs at most.

Words are runs of letters and digits, in lower case (A to Z). Items without
words, NULL ones among them, match nothing. Items go to the tasks in blocks of
bounded size, one pass over the documents for each block, so a large benchmark
takes more passes and no more memory.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.llm.hashing import in_slices, joined_bytes, lower_ascii, mix, word_bounds, word_hashes
from wagewise.sources.workbooks import ship_code_with_tasks

MAX_EDITS = 0.2
WALKS, SAMPLES, SAMPLED_STEPS = 6, 4, 4
# A walk starts at every START_WORDS-th word of an item and takes STEPS steps.
START_WORDS, STEPS = 2, 16
BLOCK_BYTES = 4 << 20

LEAK = "array<struct<item_id: long, edits: int, item_words: int, first_word: long>>"
_LEAK = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32()), ("first_word", pa.int64())]))
_FILTER_BITS = np.uint64(44)


def normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts end to end, and the first word of each text."""
    data, bounds = joined_bytes(texts)
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, bounds, (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)))
    return word_hashes(data, starts, ends), first


def cgk_walk(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, walk: int, steps: int) -> np.ndarray:
    """The words that each walk from ``starts`` puts out, a column a step; 0 past its end.

    A word's own random bits say at which steps the walk moves on from it.
    """
    moves = mix(words + np.uint64(walk * 0x51ED27 + 1))
    at, out = starts.copy(), np.zeros((len(starts), steps), dtype=np.uint64)
    for step in range(steps):
        alive = np.flatnonzero(at < ends)
        here = at[alive]
        out[alive, step] = words[here]
        at[alive] = here + ((moves[here] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return out


def fitting_edits(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any stretch of ``text``, and where that stretch begins."""
    row, begin = [0] * (len(text) + 1), list(range(len(text) + 1))
    for i, word in enumerate(item, 1):
        last, last_begin = i, 0
        new, new_begin = [i], [0]
        for j, other in enumerate(text, 1):
            best, start = row[j - 1] + (word != other), begin[j - 1]
            if row[j] + 1 < best:
                best, start = row[j] + 1, begin[j]
            if last + 1 < best:
                best, start = last + 1, last_begin
            new.append(best)
            new_begin.append(start)
            last, last_begin = best, start
        row, begin = new, new_begin
    at = min(range(len(row)), key=row.__getitem__)
    return row[at], begin[at]


def fewest_edits(item: list[int], text: list[int]) -> int:
    """The edits that ``fitting_edits`` finds, without the place: a column of differences at a time, as bits of whole numbers."""
    full, top, score = (1 << len(item)) - 1, 1 << (len(item) - 1), len(item)
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    more, less, best = full, 0, score
    for word in text:
        same = places.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (full & ~(across | more)), more & across
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down, same = up << 1 & full, down << 1 & full, same | less
        more, less = down | (full & ~(same | up)), up & same
    return best


class ItemIndex:
    """Benchmark items of one block, with their sampled walks by size class (powers of two)."""

    def __init__(self, ids: list[int], texts: list[str | None], max_edits: float = MAX_EDITS) -> None:
        words, first = normal_words(pa.array(texts, pa.string()))
        self.max_edits = max_edits
        self.items = [(i, words[a:b]) for i, a, b in zip(ids, first[:-1], first[1:]) if b > a]
        self.lists = [w.tolist() for _, w in self.items]
        pairs = [_pairs(w) for _, w in self.items]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)
        self.may_hold = np.zeros(1 << (64 - int(_FILTER_BITS)), dtype=bool)
        self.may_hold[self.pairs >> _FILTER_BITS] = True
        self.classes = []
        sizes = np.array([len(w) for _, w in self.items], dtype=np.int64)
        for power in sorted({int(n).bit_length() - 1 for n in sizes}):
            members = np.flatnonzero((sizes >= 1 << power) & (sizes < 2 << power))
            flat = np.concatenate([self.items[m][1] for m in members])
            begins = np.cumsum(sizes[members]) - sizes[members]
            owner = np.repeat(np.arange(len(members)), sizes[members])
            offset = np.arange(len(flat)) - begins[owner]
            starts = np.flatnonzero(offset % START_WORDS == 0)
            keys = np.concatenate([key for _, key in self.sampled(flat, starts, (begins + sizes[members])[owner[starts]])])
            order = np.argsort(keys, kind="stable")
            place = starts[order % len(starts)]
            needed = int((sizes[members] - 1 - 2 * (sizes[members] * max_edits).astype(int)).min())
            self.classes.append((int(sizes[members].max()), needed, keys[order], members[owner[place]].astype(np.int32), offset[place].astype(np.int32)))

    @staticmethod
    def sampled(words: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """(table, key of every start) for each sample of steps of each walk."""
        for walk in range(WALKS):
            out = cgk_walk(words, starts, ends, walk, STEPS)
            chosen = np.random.default_rng(walk).integers(0, STEPS, (SAMPLES, SAMPLED_STEPS))
            for sample, picked in enumerate(chosen):
                table, key = walk * SAMPLES + sample, np.zeros(len(starts), dtype=np.uint64)
                for step in picked:
                    key = mix(key * np.uint64(3) + out[:, step] + np.uint64(table))
                yield table, key

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For every text, the items that it holds."""
        words, first = normal_words(texts)
        found: list[list[dict]] = [[] for _ in range(len(first) - 1)]
        if not len(words) or not self.items:
            return found
        pairs = _pairs(words)
        shared = self.may_hold[pairs >> _FILTER_BITS]
        shared[shared] = np.isin(pairs[shared], self.pairs)
        before = np.concatenate([[0], np.cumsum(shared)])
        best: dict[tuple[int, int], dict] = {}
        at = np.arange(len(words))
        for size, needed, keys, owners, offsets in self.classes:
            reach = size + int(size * self.max_edits)
            holds = before[np.minimum(at + reach, len(pairs))] - before[np.minimum(at, len(pairs))] >= needed
            windows = np.concatenate([[0], np.cumsum(holds)])
            starts = np.flatnonzero(windows[at + 1] > windows[np.maximum(at + 1 - reach, 0)])  # every word of such a window
            if not len(starts):
                continue
            text = np.searchsorted(first, starts, side="right") - 1
            hits: set[tuple[int, int, int]] = set()
            for _, key in self.sampled(words, starts, first[text + 1]):
                low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
                hit = np.repeat(np.arange(len(key)), high - low)
                entry = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - high, high - low)
                hits.update(zip(text[hit].tolist(), owners[entry].tolist(), (starts[hit] - offsets[entry]).tolist()))
            compared = (-1, -1, 0)
            for where, member, begin in sorted(hits):
                # The stretch compared last also holds every fit of an item that begins up to two allowances later.
                if compared[:2] != (where, member) or begin > compared[2] + 2 * int(len(self.lists[member]) * self.max_edits):
                    self._verify(words, first, where, member, begin, best)
                    compared = (where, member, begin)
        for (where, _), leak in sorted(best.items()):
            found[where].append(leak)
        return found

    def _verify(self, words: np.ndarray, first: np.ndarray, where: int, member: int, begin: int, best: dict) -> None:
        """Compare an item with the text around where it would begin, and keep the closest stretch of each text and item."""
        item_id, item = self.items[member][0], self.lists[member]
        allowed = int(len(item) * self.max_edits)
        known = best.get((where, member))
        if known and known["edits"] == 0:
            return
        low = max(int(first[where]), begin - 2 * allowed)
        stretch = words[low:max(low, min(int(first[where + 1]), begin + len(item) + 4 * allowed))].tolist()
        if sum(map(set(stretch).__contains__, item)) < len(item) - allowed:
            return
        if fewest_edits(item, stretch) <= (allowed if known is None else known["edits"] - 1):
            edits, at = fitting_edits(item, stretch)
            best[where, member] = {"item_id": item_id, "edits": edits, "item_words": len(item), "first_word": low + at - int(first[where])}


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words; those that cross texts only weaken the first filter."""
    return mix(words[:-1] * np.uint64(3) + words[1:])


def leak_column(benchmark: DataFrame, text: Column, max_edits: float = MAX_EDITS) -> Column:
    """The items of ``benchmark`` (item_id, text) found in each text, as an array of structs; empty where clean."""
    ship_code_with_tasks()
    spark = benchmark.sparkSession
    blocks = int((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    found = []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        items = spark.sparkContext.broadcast((part["item_id"].to_pylist(), part["text"].to_pylist()))
        found.append(_leaks_in_block(items, text, max_edits))
    return reduce(F.concat, found) if len(found) > 1 else found[0]


def _leaks_in_block(items, text: Column, max_edits: float) -> Column:
    cache: list[ItemIndex] = []

    @F.arrow_udf(LEAK)
    def leaks(texts: pa.Array) -> pa.Array:
        if not cache:
            cache.append(ItemIndex(*items.value, max_edits))
        return in_slices(lambda some: pa.array(cache[0].leaks(some), _LEAK), texts)
    return leaks(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it; clean documents give none."""
    leaks = documents.select(F.col(id_col), F.explode(leak_column(benchmark, F.col(text_col))).alias("leak"))
    return leaks.select(id_col, "leak.*")
