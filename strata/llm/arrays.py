"""Vectorised text work on Arrow string columns.

Texts are handled as one flat array of UTF-8 bytes with the offsets of each
text, so words, lines and character windows of many documents are hashed with a
few numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once, at up to 50 bytes of temporary arrays for each; a longer
# text forms a chunk of its own.
CHUNK_BYTES = 1 << 19

# Words are separated by the ASCII space and the control characters 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

# Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256).astype(np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser with full avalanche)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def give_back_memory() -> None:
    """Return memory that earlier tasks freed to the system; worker processes outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries need and have it
    if trim is not None:
        trim(0)


def pieces(batch: pa.RecordBatch, column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a record batch into runs of rows with about ``size`` bytes of text."""
    data, bounds = texts(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
               bounds[first:last + 1] - bounds[first])
        first = last


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut the record batches of a task into runs of rows with about ``size`` bytes of text."""
    give_back_memory()
    for batch in batches:
        yield from pieces(batch, column, size)


class RollingHash:
    """Hashes of arbitrary byte ranges of one flat array, after one pass over it."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        self._grow(len(data) + 1)
        terms = _BYTE_CODES[data]
        terms *= RollingHash._powers[:len(data)]
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.prefix[1:])

    @classmethod
    def _grow(cls, length: int) -> None:
        if len(cls._powers) < length:
            length = max(length, CHUNK_BYTES + 1)
            for name, factor in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(length, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per range [start, end); equal bytes have equal hashes."""
        return mix((self.prefix[ends] - self.prefix[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` bytes."""
        count = max(len(self.prefix) - width, 0)
        return mix((self.prefix[width:] - self.prefix[:count]) * self._inverses[:count])


class Words(NamedTuple):
    """The words of a chunk in order: byte ranges, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray, hashed: RollingHash | None = None,
          between: np.ndarray = SPACE) -> Words:
    """Split texts at white space, or at the bytes marked in ``between``, and hash each word."""
    inside = ~between[data]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, (hashed or RollingHash(data)).ranges(starts, ends),
                 np.searchsorted(starts, bounds))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of a word-hash sequence."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + count]
    return mix(total)
