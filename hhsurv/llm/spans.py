"""Vectorised hashing of byte spans and words, for use inside Arrow batch functions.

Texts of one Arrow batch are laid end to end in a single byte array. Prefix
sums of a polynomial over that array give the 64-bit hash of any span in
constant time, so windows, shingles and lines are hashed without a Python loop.
Equal spans have equal hashes wherever they stand and in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 5
#: Bytes that part words: space and the controls from tab to carriage return.
SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, grown on demand and kept per process."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, _MASK + 1))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up[:n], cls.down[:n]


class SpanHash:
    """Hashes of spans of one sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _Powers.upto(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> SpanHash:
        return cls(_BYTE_CODES[data])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of [start, end) for each pair of positions."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of the given width, by start position."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


@dataclass
class Texts:
    """Some rows' texts end to end: row i holds data[bounds[i]:bounds[i + 1]]."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and where each row's words begin in those arrays."""
        filled = np.ones(256, bool)
        filled[list(SPACE_BYTES)] = False
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = filled[self.data]
        edge = inside[1:] != inside[:-1]
        starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
        inner = self.bounds[1:-1]  # words of neighbouring rows may touch; part them there
        cuts = np.unique(inner[inside[inner] & inside[inner + 1]])
        if len(cuts):
            starts = np.sort(np.concatenate([starts, cuts]))
            ends = np.sort(np.concatenate([ends, cuts]))
        return starts, ends, np.searchsorted(starts, self.bounds)


def texts(column: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 19) -> Iterator[Texts]:
    """The column's texts as UTF-8, null as empty, in runs of about most_bytes (a longer text stands alone)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, side="right")) - 1)
        yield Texts(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop
