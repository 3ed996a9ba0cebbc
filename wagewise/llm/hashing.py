"""Vectorised fingerprints of bytes, words and rolling windows over many texts at once.

Texts of one task are laid end to end in one byte buffer, so that words and
windows of thousands of documents are hashed by a few numpy passes. All hashes
are 64-bit polynomial hashes (wrapping arithmetic) followed by a mixing step;
they depend on the content alone, so every task computes the same values.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    out = values ^ (values >> _U64(30))
    out *= _U64(0xBF58476D1CE4E5B9)
    out ^= out >> _U64(27)
    out *= _U64(0x94D049BB133111EB)
    out ^= out >> _U64(31)
    return out


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASES[0]))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=_U64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out, out=out)


class Rolling:
    """Hashes of arbitrary stretches of one sequence, each in constant time.

    ``Rolling(values, seed).of(starts, ends)`` hashes values[start:end] for
    every pair; equal content gives equal hashes wherever it stands.
    """

    def __init__(self, values: np.ndarray, seed: int = 0) -> None:
        base = _BASES[seed]
        self._inverse = _powers(pow(base, -1, 1 << 64), len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=_U64)
        np.cumsum(values * _powers(base, len(values)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` values, by its start."""
        count = len(self._sums) - size
        if count <= 0:
            return np.zeros(0, dtype=_U64)
        return mix((self._sums[size:] - self._sums[:count]) * self._inverse[:count])


def byte_values(data: np.ndarray) -> np.ndarray:
    """Random-looking 64-bit values for bytes, the input of ``Rolling``."""
    return _BYTE_VALUES[data]


def joined_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one more entry closes the last).

    NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0]:starts[-1]], starts - starts[0]


def in_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array, rows: int = 1000) -> pa.Array:
    """``function`` over a batch, a thousand texts at a time: its arrays take many times the memory of the texts."""
    return pa.concat_arrays([function(texts.slice(at, rows)) for at in range(0, max(1, len(texts)), rows)])


def word_bounds(data: np.ndarray, text_starts: np.ndarray,
                inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every text (one more entry closes the last).

    Words are runs of the bytes marked in ``inside``, by default anything but
    the space and the control characters 9 to 13; they never cross from one text to the next.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(text_starts), np.int64)
    if inside is None:
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    fresh = np.ones(len(data) + 1, dtype=bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[text_starts] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    last = np.ones(len(data), dtype=bool)
    last[:-1] = ~inside[1:]
    closing = text_starts[(text_starts > 0) & (text_starts <= len(data))] - 1
    last[closing] = True
    ends = np.flatnonzero(inside & last) + 1
    return starts, ends, np.searchsorted(starts, text_starts)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """One hash per word, by its bytes."""
    return Rolling(byte_values(data), seed).of(starts, ends)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case and all others as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def within_texts(unit_starts: np.ndarray, total: int, size: int) -> np.ndarray:
    """For each of the ``total - size + 1`` window starts: does the window stay inside one text?

    ``unit_starts`` holds the first unit (byte or word) of every text and the total at its end.
    """
    count = max(0, total - size + 1)
    crossing = np.zeros(total + 2, dtype=np.int32)
    inner = unit_starts[1:-1]
    inner = inner[(inner > 0) & (inner < total)]
    np.add.at(crossing, np.maximum(inner - size + 1, 0), 1)
    np.add.at(crossing, inner, -1)
    return np.cumsum(crossing)[:count] == 0


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in a window of ``size`` units beginning at one of the distinct ``starts``."""
    edge = np.zeros(total + size + 1, dtype=np.int32)
    edge[starts] += 1
    edge[starts + size] -= 1
    return np.cumsum(edge)[:total] > 0
