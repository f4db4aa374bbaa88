"""Words of Arrow text columns, found and hashed with array operations.

A text is a row of bytes in UTF-8; a word is a longest run of bytes that are not
separators.  Texts are handled in slices of about a megabyte, so the memory of a
task depends on its longest text and not on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
U64 = np.uint64

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: The same set as a Spark (Java) pattern.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_PLAIN = np.arange(256, dtype=np.uint8)
LOWER = _PLAIN.copy()
LOWER[ord("A"):ord("Z") + 1] += 32

# Hashes are sums of bytes times powers of an odd number, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        table = np.full(max(size, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, U64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits of the result (one-to-one)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Words(NamedTuple):
    """Words of some texts: `first[i]` to `first[i + 1]` are those of text i; start and end are byte offsets in `data`."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = len(self.data)
        sums = np.zeros(size + 1, U64)
        np.cumsum((self.data.astype(U64) + U64(1)) * _power_table("up", size), out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * _power_table("down", size + 1)[self.start])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, row after the last, offsets, bytes) of about `size` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()) if pa.types.is_string(column.type) else column, "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        after = min(after, len(column))
        yield row, after, offsets[row:after + 1] - offsets[row], data[offsets[row]:offsets[after]]
        row = after


def find_words(offsets: np.ndarray, data: np.ndarray, lower: bool = False, separators: np.ndarray = SPACE) -> Words:
    """Words of the texts that `offsets` cuts out of `data`, with A-Z in lower case if asked."""
    inside = ~separators[data]
    joined = inside[1:] & inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    joined[borders - 1] = False
    start = np.flatnonzero(inside & ~np.concatenate(([False], joined))) if len(data) else np.zeros(0, np.int64)
    end = np.flatnonzero(inside & ~np.concatenate((joined, [False]))) + 1 if len(data) else np.zeros(0, np.int64)
    return Words(LOWER[data] if lower else data, np.searchsorted(start, offsets), start, end)
