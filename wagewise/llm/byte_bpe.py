"""Byte-level BPE by prefix dynamic programming: exact encoding, decoding, appends and edits.

Every prefix of a byte string has one token that its encoding ends with. The
coder stores that last token for each prefix: token t may end the prefix of
length i if the last token of the prefix before t and t itself stay apart,
that is, if merging the bytes of the two alone gives the same two back. The encoding is read
off from the end. Since a prefix's entry never depends on what follows,
appended bytes only add entries, and an edit only redoes those after it.

Texts are first cut by a split pattern, and each match is encoded on its own,
so results equal those of a merging encoder with the same ranks. No special
tokens: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.llm.hashing import in_slices, mix
from wagewise.sources.workbooks import ship_code_with_tasks

# Splits a text into contractions, words, numbers, punctuation and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_NO_RANK = 1 << 60
_CACHED_STRETCHES = 400_000
# The split pattern looks at most this many characters past the end of a match.
_LOOKAHEAD = 3
# Pieces up to this many bytes are encoded together, so many at a time.
_SHORT, _TOGETHER = 32, 16_384
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token a line, base64 bytes and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Apart(dict):
    """Whether two neighbouring tokens survive the merging of their bytes; found out when first asked for."""

    def __init__(self, coder: ByteBpe) -> None:
        self._coder = coder

    def __missing__(self, pair: tuple[int, int]) -> bool:
        """Undo the merges of both tokens one by one, the latest first.

        If the two parts at the seam could have merged before that, they would have.
        """
        coder, (left, right), before = self._coder, pair, _NO_RANK
        while coder.ranks.get(coder.bytes_of[left] + coder.bytes_of[right], _NO_RANK) >= before:
            halves = coder.halves[max(left, right)].tolist()
            if halves[0] < 0:
                self[pair] = True
                return True
            # Of equal merges the left one comes first, so the right one is undone first.
            left, right, before = (halves[1], right, left) if left > right else (left, halves[0], right + 1)
        self[pair] = False
        return False


def token_halves(ranks: dict[bytes, int]) -> np.ndarray:
    """For each token, the two tokens whose merge makes it; -1 for a single byte."""
    halves = np.full((max(ranks.values()) + 1, 2), -1, dtype=np.int64)
    for data, token in ranks.items():
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            pairs = [ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
            at = pairs.index(min(pairs))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            halves[token] = ranks[parts[0]], ranks[parts[1]]
    return halves


class _ManyPieces:
    """The prefix table of thousands of short pieces at once: one row a piece, filled in a column (prefix length) at a time.

    An automaton reads the pieces byte by byte. Its state names the longest
    token that ends at the byte, and each token the next shorter one, so that no other ending is tried.
    """

    def __init__(self, bytes_of: list[bytes], halves: np.ndarray) -> None:
        self._halves = halves
        self._values = mix(np.arange(1, 257, dtype=np.uint64))
        self.size = np.array([len(t) for t in bytes_of], dtype=np.int64)
        self._power = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(self.size.max(), _BASE)]))
        data, ends = np.frombuffer(b"".join(bytes_of), dtype=np.uint8), np.cumsum(self.size)
        self._hash = np.zeros(len(bytes_of), dtype=np.uint64)
        for at in range(int(self.size.max())):
            longer = np.flatnonzero(self.size > at)
            self._hash[longer] = self._hash[longer] * _BASE + self._values[data[(ends - self.size)[longer] + at]]
        self._known = np.zeros(1 << 20, dtype=bool)
        self._known[self._hash >> np.uint64(44)] = True
        # Each table has a place for every token that found none in the tables before it.
        self._tables, rest, shift = [], np.arange(len(bytes_of)), 42
        while len(rest):
            table = np.zeros(1 << 18, dtype=np.int32)
            place = self._place(self._hash[rest], shift)
            table[place] = rest
            self._tables.append((shift, table))
            rest, shift = rest[table[place] != rest], shift - 3
        self._build_automaton(bytes_of)
        # What was last found out about a pair of tokens, at a place that the pair gives.
        self._asked, self._answers = np.full(1 << 20, -1, dtype=np.int64), np.zeros(1 << 20, dtype=bool)

    def _build_automaton(self, bytes_of: list[bytes]) -> None:
        """A state is a token's beginning; reading a byte leads to the longest beginning that the bytes read end with."""
        below: list[dict[int, int]] = [{}]
        token_at = {}
        for token, data in enumerate(bytes_of):
            state = 0
            for byte in data:
                if byte not in below[state]:
                    below[state][byte] = len(below)
                    below.append({})
                state = below[state][byte]
            if data:
                token_at[state] = token
        self._next = np.zeros((len(below), 256), dtype=np.int32)
        self._longest, self._shorter = np.full(len(below), -1, dtype=np.int32), np.full(len(bytes_of), -1, dtype=np.int32)
        level = [(0, 0)]
        while level:
            deeper = []
            for state, suffix in level:
                # What a state doesn't know, its longest proper suffix that is a state does.
                self._next[state] = self._next[suffix]
                self._longest[state] = self._longest[suffix]
                if state in token_at:
                    self._shorter[token_at[state]], self._longest[state] = self._longest[suffix], token_at[state]
                for byte, child in below[state].items():
                    deeper.append((child, int(self._next[suffix, byte]) if state else 0))
                    self._next[state, byte] = child
            level = deeper

    @staticmethod
    def _place(hashes: np.ndarray, shift: int) -> np.ndarray:
        return (hashes >> np.uint64(shift)) & np.uint64((1 << 18) - 1)

    def _tokens(self, hashes: np.ndarray) -> np.ndarray:
        """The token with each hash; -1 where there is none."""
        out = np.full(hashes.shape, -1, dtype=np.int64)
        flat, hashes = out.reshape(-1), hashes.reshape(-1)
        at = np.flatnonzero(self._known[hashes >> np.uint64(44)])
        asked = hashes[at]
        for shift, table in self._tables:
            token = table[self._place(asked, shift)]
            found = self._hash[token] == asked
            flat[at[found]] = token[found]
            at, asked = at[~found], asked[~found]
        return out

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """As ``_Apart``, for many pairs."""
        pair = (left.astype(np.int64) << 32) | right
        place = ((pair.view(np.uint64) * _BASE) >> np.uint64(44)).astype(np.int64)
        fresh = np.flatnonzero(self._asked[place] != pair)
        apart = self._answers[place]
        if len(fresh):
            apart[fresh] = self._find_apart(left[fresh], right[fresh])
            # Of several pairs with one place, the answer must belong to the one that is noted.
            self._asked[place[fresh]] = pair[fresh]
            noted = fresh[self._asked[place[fresh]] == pair[fresh]]
            self._answers[place[noted]] = apart[noted]
        return apart

    def _find_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        apart, asked, before = np.zeros(len(left), dtype=bool), np.arange(len(left)), np.full(len(left), _NO_RANK)
        while len(asked):
            merged = self._tokens(self._hash[left] * self._power[self.size[right]] + self._hash[right])
            going = np.where(merged < 0, _NO_RANK, merged) >= before
            whole = self._halves[np.maximum(left, right), 0] < 0
            apart[asked[going & whole]] = True
            go = going & ~whole
            asked, left, right = asked[go], left[go], right[go]
            undo_left = left > right
            before = np.where(undo_left, left, right + 1)
            left, right = np.where(undo_left, self._halves[left, 1], left), np.where(undo_left, right, self._halves[right, 0])
        return apart

    def encode(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, tokens: np.ndarray) -> None:
        """Put the tokens of the pieces of ``data`` (the longest first) into ``tokens``, each at its first byte."""
        table = data[np.minimum(start[:, None] + np.arange(size[0]), len(data) - 1)]
        state, states = np.zeros(len(start), dtype=np.int32), []
        for end in range(1, int(size[0]) + 1):
            rows = int(np.searchsorted(-size, -end, side="right"))
            state[:rows] = self._next[state[:rows], table[:rows, end - 1]]
            states.append(state[:rows].copy())
        token = self._longest[state]
        whole = self.size[token] == size
        # A piece that is itself a token stays whole.
        tokens[start[whole]] = token[whole]
        rest = np.flatnonzero(~whole)
        start, size = start[rest], size[rest]
        last = np.full((len(rest), len(states) + 1), -1, dtype=np.int32)
        for end, state in enumerate(states, 1):
            missing = np.arange(np.searchsorted(-size, -end, side="right"))
            token = self._longest[state[rest[missing]]]
            while len(missing):
                begin = end - self.size[token]
                valid = begin == 0
                inner = np.flatnonzero(~valid)
                valid[inner] = self._apart(last[missing[inner], begin[inner]], token[inner])
                last[missing[valid], end] = token[valid]
                missing, token = missing[~valid], self._shorter[token[~valid]]
        row, at = np.arange(len(rest)), size
        while len(row):
            token = last[row, at]
            at = at - self.size[token]
            tokens[start[row] + at] = token
            row, at = row[at > 0], at[at > 0]


class ByteBpe:
    """Encoder and decoder for one set of ranks; keeps what it has learnt about words and token pairs."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, halves: np.ndarray | None = None) -> None:
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.bytes_of = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.bytes_of[rank] = token
        self.halves = token_halves(ranks) if halves is None else halves
        self._longest = max(map(len, self.ranks))
        self._apart = _Apart(self)
        self._many = _ManyPieces(self.bytes_of, self.halves)
        self._after_space: dict[str, bytes] = {}

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``data``, the shortest first.

        ``known`` holds the entries of a string that ``data`` begins with; they are taken over.
        """
        # One entry more than there are prefixes: the empty one has no token.
        last = [-1, *(known or ())]
        rank_of, apart, longest = self.ranks.get, self._apart, self._longest
        for end in range(len(last), len(data) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = rank_of(data[start:end])
                if token is not None and (start == 0 or apart[last[start], token]):
                    last.append(token)
                    break
        return last[1:]

    def read_off(self, last: list[int]) -> list[int]:
        """The tokens of the longest prefix."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.bytes_of[last[end - 1]])
        return out[::-1]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces end to end, and their tokens, each at its first byte (-1 elsewhere)."""
        data = np.frombuffer("".join(pieces).encode(), dtype=np.uint8)
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        bounds = letters[np.cumsum([0, *map(len, pieces)])]
        start, size = bounds[:-1], np.diff(bounds)
        tokens = np.full(len(data), -1, dtype=np.int32)
        for k in np.flatnonzero(size > _SHORT).tolist():
            piece = data[start[k]:start[k] + size[k]].tobytes()
            whole = self.ranks.get(piece)
            found = np.array(self.read_off(self.last_tokens(piece)) if whole is None else [whole])
            tokens[start[k] + np.cumsum(self._many.size[found]) - self._many.size[found]] = found
        short = np.flatnonzero(size <= _SHORT)
        short = short[np.argsort(-size[short], kind="stable")]
        for at in range(0, len(short), _TOGETHER):
            some = short[at:at + _TOGETHER]
            self._many.encode(data, start[some], size[some], tokens)
        return data, tokens

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches of text that each follow a space and hold none."""
        data, tokens = self._encode_pieces(self.split.findall("".join([" " + s for s in stretches])))
        found = np.append(0, np.cumsum(tokens >= 0))
        edges = (4 * found[np.append(np.flatnonzero(data == 32), len(data))]).tolist()
        ids = tokens[tokens >= 0].tobytes()
        self._after_space.update(zip(stretches, (ids[a:b] for a, b in zip(edges, edges[1:]))))

    def encode_many(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text, as the bytes of 32-bit numbers; NULL has none.

        The split pattern always cuts before a single space between two other
        characters, so what stands between such spaces is encoded once and looked up after that.
        """
        cut = [(text or "").split(" ") for text in texts]
        if len(self._after_space) > _CACHED_STRETCHES:
            self._after_space.clear()
        asked = set().union(*(parts[1:] for parts in cut)).difference(self._after_space)
        # A stretch that is empty or has white space at an end is never learnt: its text is encoded whole.
        self._learn([s for s in asked if s and s == s.strip()])
        heads, tails = [], []
        for parts in cut:
            whole = len(parts) > 1 and parts[0] != parts[0].rstrip()
            try:
                tails.append(b"" if whole else b"".join(map(self._after_space.__getitem__, parts[1:])))
            except KeyError:
                tails.append(b"")
                whole = True
            heads.append(self.split.findall(" ".join(parts) if whole else parts[0]))
        _, tokens = self._encode_pieces([piece for head in heads for piece in head])
        found = np.append(0, np.cumsum(tokens >= 0))
        edges = (4 * found[np.cumsum([0, *(sum(len(piece.encode()) for piece in head) for head in heads)])]).tolist()
        ids = tokens[tokens >= 0].tobytes()
        return [ids[a:b] + tail for a, b, tail in zip(edges, edges[1:], tails)]

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of one text."""
        return np.frombuffer(self.encode_many([text])[0], dtype=np.int32)

    def decode(self, ids: np.ndarray | list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.asarray(ids).tolist()))


class EditableEncoding:
    """An encoded text that takes appends and edits, redoing only the tokens near them."""

    def __init__(self, coder: ByteBpe, text: str = "") -> None:
        self._coder, self.text = coder, ""
        self._pieces: list[tuple[int, str, list[int]]] = []
        self.append(text)

    @property
    def ids(self) -> list[int]:
        out: list[int] = []
        for _, piece, last in self._pieces:
            whole = self._coder.ranks.get(piece.encode())
            out += [whole] if whole is not None else self._coder.read_off(last)
        return out

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``stop``."""
        moved = len(text) - (stop - start)
        old = self._pieces
        keep = sum(at + len(piece) + _LOOKAHEAD <= start for at, piece, _ in old)
        begin = old[keep][0] if keep < len(old) else (old[-1][0] + len(old[-1][1]) if old else 0)
        self.text = self.text[:start] + text + self.text[stop:]
        later = {at + moved: k for k, (at, _, _) in enumerate(old) if at >= stop}
        fresh: list[tuple[int, str, list[int]]] = []
        rest: list[tuple[int, str, list[int]]] = []
        for match in self._coder.split.finditer(self.text, begin):
            if match.start() >= start + len(text) and match.start() in later:
                rest = [(at + moved, piece, last) for at, piece, last in old[later[match.start()]:]]
                break
            data, known = match.group().encode(), []
            if keep + len(fresh) < len(old):
                before = old[keep + len(fresh)]
                same = len(os.path.commonprefix([before[1].encode(), data]))
                known = before[2][:same]
            fresh.append((match.start(), match.group(), self._coder.last_tokens(data, known)))
        self._pieces = old[:keep] + fresh + rest


def share_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The ranks for every executor; a vocabulary is a file of about a megabyte, whatever the corpus.

    ``path`` is a rank file, by default the 50k vocabulary in the folder that TOKENIZER_DIR names.
    """
    ship_code_with_tasks()
    ranks = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return spark.sparkContext.broadcast((ranks, token_halves(ranks)))


def _coder(ranks: Broadcast) -> ByteBpe:
    """The Python worker's coder. It stays with the broadcast, so later tasks of the worker profit from what it has learnt."""
    if not hasattr(ranks, "coder"):
        ranks.coder = ByteBpe(ranks.value[0], halves=ranks.value[1])
    return ranks.coder


def encode_column(ranks: Broadcast, text: Column) -> Column:
    """Token ids of a text column as array<int>; NULL and empty texts have none."""
    def encoded(texts: pa.Array) -> pa.Array:
        found = _coder(ranks).encode_many(texts.to_pylist())
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), dtype=np.int32))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return in_slices(encoded, texts)
    return encode(text)


def decode_column(ranks: Broadcast, ids: Column) -> Column:
    """The bytes that the token ids stand for."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        bytes_of = _coder(ranks).decode
        return pa.array([bytes_of(i.values.to_numpy()) if i.is_valid else None for i in lists], pa.binary())
    return decode(ids)


def encode_documents(df: DataFrame, ranks: Broadcast, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` with token_ids and n_tokens (columns of these names are replaced)."""
    return df.withColumn("token_ids", encode_column(ranks, F.col(text_col))).withColumn("n_tokens", F.size("token_ids").cast("long"))
