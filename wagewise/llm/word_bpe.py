"""BPE with word ends, where byte pairs that no token holds cut words into parts encoded on their own.

A merge only ever joins bytes that stand next to each other inside some token.
So where two neighbouring bytes of a word stand together in no token, every
encoding has a boundary, and the parts on both sides can be encoded apart and
put together again. The last byte of a word counts as a symbol of its own, since
tokens that end a word differ from those that don't. Parts of thousands of words are merged at once.

Texts are normalised as the vocabulary file says (composed, in lower case,
without white space) and cut into words. The file's special strings in a text become their own tokens.

NULL and empty texts have no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.llm.hashing import in_slices
from wagewise.sources.workbooks import ship_code_with_tasks

VOCABULARY_FILE = "word_bpe_49k.json"

_NO_MERGE = np.int32(1 << 30)
_CACHED_STRETCHES = 400_000
# Parts up to this many bytes are merged together, so many at a time; longer ones one by one.
_SHORT, _TOGETHER = 48, 16_384


@dataclass(frozen=True)
class Vocabulary:
    """What a tokenizer file says: token strings by id, merges as (left, right, merged), first ids of bytes, word pattern, special strings."""

    strings: list[str]
    merges: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    pattern: str
    special: dict[str, int]


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in token strings: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """A BPE tokenizer file whose tokens mark the end of a word with a suffix."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings = [""] * (max([*ids.values(), *special.values()]) + 1)
    for text, token in (ids | special).items():
        strings[token] = text
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]], dtype=np.int32)
    letters = _byte_letters()
    pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return Vocabulary(strings, merges, np.array([ids[a] for a in letters], dtype=np.int32),
                      np.array([ids[a + end] for a in letters], dtype=np.int32), pattern, special)


class _PairRanks:
    """The rank of the merge of two tokens, looked up for whole arrays of pairs."""

    def __init__(self, merges: np.ndarray) -> None:
        keys, rest, self._tables = self._keys(merges[:, 0], merges[:, 1]), np.arange(len(merges), dtype=np.int32), []
        # Each table has a place for every pair that found none in the tables before it.
        while len(rest):
            shift = np.uint64(46 - len(self._tables))
            known, ranks = np.zeros(1 << 18, dtype=np.uint64), np.full(1 << 18, _NO_MERGE)
            place = self._place(keys[rest], shift)
            # Of two equal pairs the first one counts.
            known[place[::-1]], ranks[place[::-1]] = keys[rest[::-1]], rest[::-1]
            self._tables.append((shift, known, ranks))
            rest = rest[known[place] != keys[rest]]

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) + np.uint64(1)) << np.uint64(32) | right.astype(np.uint64)

    @staticmethod
    def _place(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> shift) & np.uint64((1 << 18) - 1)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, out = self._keys(left, right), None
        for shift, known, ranks in self._tables:
            place = self._place(keys, shift)
            found = np.where(known[place] == keys, ranks[place], _NO_MERGE)
            out = found if out is None else np.minimum(out, found)
        return out


class WordBpe:
    """Encoder and decoder for one vocabulary; remembers the stretches of text it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._ranks = _PairRanks(vocabulary.merges)
        # Specials and single spaces are matches of their own; spaces then part the stretches of text.
        names = "|".join(map(regex.escape, vocabulary.special))
        self._special = regex.compile(f"({names})") if names else None
        self._words = regex.compile(f"{vocabulary.pattern}| ")
        self._known: dict[str, bytes] = {}
        # Symbols 0 to 255 are bytes inside a word, the rest are last bytes.
        first = {int(t): s for s, t in enumerate([*vocabulary.inner, *vocabulary.final])}
        last = dict(first)
        self.together = np.zeros((512, 512), dtype=bool)
        for left, right, merged in vocabulary.merges.tolist():
            self.together[last[left], first[right]] = True
            first[merged], last[merged] = first[left], last[right]

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge one part step by step, the lowest rank first and of equal ones the leftmost."""
        if not hasattr(self, "_rank_of"):
            self._rank_of = {}
            for rank, (left, right, merged) in enumerate(self.vocabulary.merges.tolist()):
                self._rank_of.setdefault((left, right), (rank, merged))
        after, before = [*range(1, len(tokens)), -1], list(range(-1, len(tokens) - 1))
        waiting: list[tuple[int, int, int, int, int]] = []

        def ask(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (found := self._rank_of.get((tokens[at], tokens[after[at]]))):
                heapq.heappush(waiting, (found[0], at, tokens[at], tokens[after[at]], found[1]))

        for at in range(len(tokens)):
            ask(at)
        while waiting:
            _, at, left, right, merged = heapq.heappop(waiting)
            gone = after[at]
            if tokens[at] != left or gone < 0 or tokens[gone] != right:
                continue
            tokens[at], tokens[gone], after[at] = merged, -1, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            ask(before[at])
            ask(at)
        return [t for t in tokens if t >= 0]

    def _merge_short(self, tokens: np.ndarray) -> np.ndarray:
        """Merge the parts in the rows of ``tokens`` (-1 after their end); what is left of each row comes first in it."""
        merged, out = self.vocabulary.merges[:, 2], np.full_like(tokens, -1)
        ranks = np.full(tokens.shape, _NO_MERGE)
        ranks[:, :-1] = self._ranks.of(tokens[:, :-1], tokens[:, 1:])
        row, column = np.arange(len(tokens)), np.arange(tokens.shape[1])
        while len(row):
            here, at = np.arange(len(row)), ranks.argmin(1)
            best = ranks[here, at]
            going = best < _NO_MERGE
            if not going.all():
                out[row[~going], :tokens.shape[1]] = tokens[~going]
                row, tokens, ranks, at, best = row[going], tokens[going], ranks[going], at[going], best[going]
                here = here[:len(row)]
            if not len(row):
                break
            # The merged token takes the place of its left half; all after its right half move up by one.
            stay = column[:tokens.shape[1] - 1] <= at[:, None]
            tokens, ranks = np.where(stay, tokens[:, :-1], tokens[:, 1:]), np.where(stay, ranks[:, :-1], ranks[:, 1:])
            tokens[here, at] = merged[best]
            right = np.where(at + 1 < tokens.shape[1], tokens[here, np.minimum(at + 1, tokens.shape[1] - 1)], -1)
            ranks[here, at] = self._ranks.of(tokens[here, at], right)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self._ranks.of(tokens[inner, at[inner] - 1], tokens[inner, at[inner]])
        return out

    def _merge(self, tokens: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Merge parts of the flat array ``tokens`` in place; -1 fills what they no longer need."""
        for part in np.flatnonzero(size > _SHORT):
            stretch = slice(start[part], start[part] + size[part])
            found = self._merge_long(tokens[stretch].tolist())
            tokens[stretch] = found + [-1] * (size[part] - len(found))
        short = np.flatnonzero((size > 1) & (size <= _SHORT))
        short = short[np.argsort(size[short], kind="stable")]
        for low in range(0, len(short), _TOGETHER):
            some = short[low:low + _TOGETHER]
            column = np.arange(size[some[-1]])
            inside = column < size[some][:, None]
            place = np.where(inside, start[some][:, None] + column, 0)
            found = self._merge_short(np.where(inside, tokens[place], -1))
            tokens[place[inside]] = found[inside]

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches of text that hold no spaces."""
        # Every capital sigma becomes the same letter, also at the end of a word.
        joined = unicodedata.normalize("NFC", " ".join(stretches)).replace("Σ", "σ").lower()
        # One word a line; a space on a line of its own parts the stretches.
        data = np.frombuffer("\n".join([*self._words.findall(joined), " ", ""]).encode(), dtype=np.uint8)
        ends = np.ones(len(data), dtype=bool)
        ends[:-1] = (data[:-1] == 10) | (data[1:] == 10)
        cut = np.ones(len(data) + 1, dtype=bool)
        symbols = data + np.where(ends, 256, 0)
        cut[1:-1] = ~self.together[symbols[:-1], symbols[1:]]
        bounds = np.flatnonzero(cut)
        tokens = np.where(ends, self.vocabulary.final[data], self.vocabulary.inner[data])
        self._merge(tokens, bounds[:-1], np.diff(bounds))
        tokens[(data == 10) | (data == 32)] = -1
        edges = np.concatenate([[0], 4 * np.cumsum(tokens >= 0)[data == 32]]).tolist()
        ids = tokens[tokens >= 0].tobytes()
        self._known.update(zip(stretches, (ids[a:b] for a, b in zip(edges, edges[1:]))))

    def _learn_special(self, stretches: list[str]) -> None:
        """Encode stretches with special strings, which part the text on both sides before anything else is done."""
        special, cut = self.vocabulary.special, {s: self._special.split(s) for s in stretches}
        self._learn(list(set().union(*cut.values()).difference(special, self._known)))
        self._known.update({s: b"".join(np.int32(special[p]).tobytes() if p in special else self._known[p] for p in parts)
                            for s, parts in cut.items()})

    def encode_many(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text, as the bytes of 32-bit numbers. No word crosses a space, so what stands between spaces is looked up."""
        cut = [(text or "").split(" ") for text in texts]
        if len(self._known) > _CACHED_STRETCHES:
            self._known.clear()
        fresh = set().union(*cut).difference(self._known)
        marked = [s for s in fresh if self._special.search(s)] if self._special and self._special.search(" ".join(fresh)) else []
        self._learn(list(fresh.difference(marked)))
        self._learn_special(marked)
        return [b"".join(map(self._known.__getitem__, parts)) for parts in cut]

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.encode_many([text])[0], dtype=np.int32)

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The token strings with a space between them, since the vocabulary file names no decoder."""
        return " ".join(map(self.vocabulary.strings.__getitem__, np.asarray(ids).tolist()))


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary for every executor; its file has a few megabytes, whatever the corpus.

    ``path`` is a tokenizer file, by default the 49k word vocabulary in the folder that TOKENIZER_DIR names.
    """
    ship_code_with_tasks()
    # Plain values, since workers without this package can't load its classes from a broadcast.
    return spark.sparkContext.broadcast(vars(read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))))


def _coder(vocabulary: Broadcast) -> WordBpe:
    """The Python worker's coder, kept with the broadcast between tasks."""
    if not hasattr(vocabulary, "word_coder"):
        vocabulary.word_coder = WordBpe(Vocabulary(**vocabulary.value))
    return vocabulary.word_coder


def encode_column(vocabulary: Broadcast, text: Column) -> Column:
    """Token ids of a text column as array<int>."""
    def encoded(texts: pa.Array) -> pa.Array:
        found = _coder(vocabulary).encode_many(texts.to_pylist())
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), dtype=np.int32))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return in_slices(encoded, texts)
    return encode(text)


def decode_column(vocabulary: Broadcast, ids: Column) -> Column:
    """The text that the token ids stand for; NULL stays NULL."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        text_of = _coder(vocabulary).decode
        return pa.array([text_of(i.values.to_numpy()) if i.is_valid else None for i in lists], pa.string())
    return decode(ids)


def encode_documents(df: DataFrame, vocabulary: Broadcast, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` with token_ids and n_tokens (columns of these names are replaced)."""
    return df.withColumn("token_ids", encode_column(vocabulary, F.col(text_col))).withColumn("n_tokens", F.size("token_ids").cast("long"))
