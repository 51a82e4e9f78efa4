"""Hashes of words, byte strings and their runs, computed over whole Arrow columns with NumPy.

Texts are never turned into Python strings: the column's UTF-8 buffer is read
as one array.  Running sums with powers of an odd number give the 64-bit hash of
any run of units in constant time, equal for equal runs wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in pieces of about so many bytes; a longer text is one piece.
PIECE = 1 << 20
BYTE_BASE, UNIT_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
#: The same, with A-Z as a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
IS_SEPARATOR = np.zeros(256, dtype=bool)
IS_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, PIECE + 1)
        each = []
        for b in (base, pow(base, -1, 1 << 64)):
            x = np.full(size, b, dtype=np.uint64)
            x[0] = 1
            each.append(np.cumprod(x, dtype=np.uint64))
        _powers[base] = (each[0], each[1])
    return _powers[base]


class Runs:
    """Hashes of runs of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray, base: int = UNIT_BASE):
        up, self._down = powers(base, len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts] + lengths * np.uint64(BYTE_BASE))

    def of_length(self, n: int) -> np.ndarray:
        """Hashes of all runs of ``n`` codes."""
        count = max(len(self._sums) - n, 0)
        return mixed((self._sums[n:] - self._sums[:count]) * self._down[:count])


def pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into pieces of whole rows: first row, end row, bytes, byte offset of each row.

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(int(np.searchsorted(offsets, offsets[row] + PIECE, side="right")) - 1, row + 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = IS_SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row."""
    gap = separators[data]
    before = np.concatenate(([True], gap))
    before[offsets] = True
    after = before[1:] | False
    after[:-1] = gap[1:]
    after[-1:] = True
    after[offsets[(offsets > 0)] - 1] = True
    starts = np.flatnonzero(~gap & before[:-1])
    return starts, np.flatnonzero(~gap & after) + 1, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of every word."""
    return Runs(codes[data], BYTE_BASE).of(starts, ends)
