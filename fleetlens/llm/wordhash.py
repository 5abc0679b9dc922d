"""Words of a column of texts and their hashes, as numpy arrays.

A word is a maximal run of bytes other than space and 0x09-0x0D. Everything
is computed from the UTF-8 bytes of an Arrow column at once; no Python string
is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLAB_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD1342543DE82EF95 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below n, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        table = np.full(1 << max(12, (n - 1).bit_length()), base, dtype=np.uint64)
        table[0] = 1
        have = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets (one more than rows).

    A null text is an empty slice.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(at):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    body = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[at[0]:at[-1]], at - at[0]


def slabs(offsets: np.ndarray, limit: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


@dataclass
class Words:
    """Words of some texts: row of each, byte range in ``data`` and hash."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prefix: np.ndarray
    first: np.ndarray  # index of each row's first word, one more than rows

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``length`` bytes (0 if shorter)."""
        end = self.end if length is None else np.minimum(self.start + length, self.end)
        inverse = pow(_BASE, -1, 1 << 64)
        value = (self.prefix[end] - self.prefix[self.start]) * powers(inverse, len(self.data) + 1)[self.start]
        value = mix(value + (np.uint64(0) if length is None else np.uint64(length)))
        return value if length is None else np.where(self.end - self.start >= length, value, np.uint64(0))


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Words of the rows cut out of ``data`` by ``offsets`` (from 0).

    ``between`` tells for each byte value whether it separates words.
    """
    if lower:
        data = _LOWER[data]
    inside = ~between[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=prefix[1:])
    first = np.searchsorted(start, offsets, side="left")
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, row, start, end, prefix, first)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, rows not regarded."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(_STEP, len(hashes)), out=total[1:])
    inverse = powers(pow(_STEP, -1, 1 << 64), n)
    return mix((total[length:] - total[:n]) * inverse)
