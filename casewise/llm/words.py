"""Vectorised word splitting and hashing over Arrow string columns.

The operators of this package look at every byte of every text, so the common
part works on whole Arrow batches at once: the UTF-8 bytes are taken from the
column's buffer without copying, words are found with array comparisons and
hashed with prefix sums. A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return; the letters A-Z count as
a-z, all other bytes as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5  # odd: has an inverse modulo 2**64
_SHINGLE = U64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


LETTER = np.zeros(256, dtype=bool)  # a-z and A-Z, and every byte of other scripts
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer row comes alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def text_slices(batch: pa.RecordBatch, column: str, most: int = 24 << 20) -> Iterator[pa.RecordBatch]:
    """Pieces of an Arrow batch with at most ``most`` bytes of text each; a longer text comes alone."""
    _, offsets = text_bytes(batch.column(column))
    for first, last in slices(offsets, most):
        yield batch.slice(first, last - first)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=U64) * U64(0x2545F4914F6CDD1D))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to ``size``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        x = np.full(size, base, dtype=U64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=U64))
    return out[0], out[1]


class SpanHasher:
    """Hashes of any spans of an array, from one prefix sum."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(20, int(len(values)).bit_length())
        power, self.inverse = _powers(size)
        self.sums = np.zeros(len(values) + 1, dtype=U64)
        np.cumsum(values * power[:len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of ``values[start:end]`` for each span."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def runs(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` values."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHasher(values).spans(starts, ends)


def words(data: np.ndarray, offsets: np.ndarray,
          inside: np.ndarray = ~SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words lie before each row's start.

    ``inside`` tells for each byte value whether it belongs to words.
    """
    solid = inside[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and how many words lie before each row's start."""
    starts, ends, before = words(data, offsets)
    return span_hashes(byte_values()[LOWER[data]], starts, ends), before


def shingle_hashes(hashes: np.ndarray, before: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a row, and the row of each.

    A row with fewer words gives its whole sequence as one; a row without
    words gives none. Repeats are kept.
    """
    counts = np.diff(before)
    rows = np.repeat(np.arange(len(counts)), counts)
    out = hashes.copy()
    for k in range(1, width):
        out[:-k] = out[:-k] * _SHINGLE + hashes[k:]
        out[max(0, len(out) - k):] = 0
    place = np.arange(len(hashes)) - before[:-1][rows]
    whole = place + width <= counts[rows]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        value = int(counts[row])
        for x in hashes[before[row]:before[row + 1]]:
            value = (value * int(_SHINGLE) + int(x)) % 2**64
        out[before[row]] = value
        whole[before[row]] = True
    return mix(out[whole]), rows[whole]
