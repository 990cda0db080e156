"""Word and word-sequence hashes of whole Arrow text columns, without a Python object per word.

A text column is one buffer of UTF-8 bytes with row offsets.  Words, and runs
of words, are hashed as polynomials over that buffer: one running sum gives
the hash of any span in constant time, so a task's cost grows with its bytes
and not with the number or the length of the spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text is taken whole, alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
        if n > CHUNK_BYTES + 1:
            del _powers[base]  # one very long text does not stay in memory
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for each span; equal content gives equal hashes."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(values)), out=sums[1:])
    inverse = _power(pow(_BASE, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of consecutive rows: ``first[i]:first[i + 1]`` are the words of row ``row + i``."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes, or of one longer row."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high
        low = high


def edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes; a run ends with its row."""
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[rows] = inside[rows]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = np.append(rows[1:], offsets[-1]) - 1 if len(rows) else rows
    stops[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words(column: pa.Array, lower: bool = False, limit: int = CHUNK_BYTES) -> Iterator[Words]:
    """Words (runs of anything but blanks, tabs and line ends) of a text column, chunk by chunk.

    ``lower`` turns A-Z into a-z first.
    """
    data, offsets = text_buffer(column)
    for low, high in chunks(offsets, limit):
        part = data[offsets[low]:offsets[high]]
        if lower:
            part = _LOWER[part]
        own = offsets[low:high + 1] - offsets[low]
        starts, ends = edges(~_SPACE[part], own)
        yield Words(low, part, own, starts, ends, np.searchsorted(starts, own))


def windows(first: np.ndarray, size: int) -> np.ndarray:
    """Index of each word at which a run of ``size`` words of one row starts."""
    total = int(first[-1])
    fits = np.zeros(total + 1, dtype=np.int32)
    starts, ends = first[:-1], np.maximum(first[1:] - size + 1, first[:-1])
    np.add.at(fits, starts, 1)
    np.add.at(fits, ends, -1)
    return np.flatnonzero(np.cumsum(fits[:-1]) > 0)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)
