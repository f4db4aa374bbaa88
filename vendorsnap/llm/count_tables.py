"""Counts by 64-bit hash in four to five bytes a row, for tables in which most counts are small.

A row's place tells the leading bits of its hash, so only the next 32 are kept.  A hash that is not
in the table is taken for one that is with a chance of about 4 in a billion, whatever the table's size.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from vendorsnap.llm.shared_files import MAPPED_FILES, map_file, put_file

U64 = np.uint64
#: Types of the counts: none are kept where the first is one, then those below 256, then all others.
KINDS = ("", "u1", "i8")


def _bucket_bits(rows: int) -> int:
    """Hash bits told by a row's place in its file: 8 to 16 rows share them."""
    return max(1, (rows >> 4).bit_length())


def _split(keys: np.ndarray, bits: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key and the 32 bits that are kept of it."""
    keys, more = keys << U64(bits), _bucket_bits(rows)
    return (keys >> U64(64 - more)).astype(np.int64), ((keys << U64(more)) >> U64(32)).astype(np.uint32)


class CountTable(NamedTuple):
    """Files of rows by the leading bits of their hashes; `single` has the values of rows whose first count is one."""

    folder: str
    bits: int
    single: dict[str, int]
    rows: dict[int, list[int]]

    def find(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """The counts of each key, zero for those that the table does not hold."""
        order = np.argsort(keys)
        asked = keys[order]
        values = {name: np.zeros(len(keys), np.int64) for name in self.single}
        parts = asked >> U64(64 - self.bits)
        cuts = np.concatenate(([0], np.flatnonzero(parts[1:] != parts[:-1]) + 1, [len(parts)])) if len(parts) else [0]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            part = int(parts[lo])
            for kind, rows in zip(KINDS, self.rows.get(part, [0] * len(KINDS)), strict=True):
                if not rows:
                    continue
                starts, held, columns = _load(f"{self.folder}/{part:05d}{kind}", rows, kind, len(self.single))
                bucket, kept = _split(asked[lo:hi], self.bits, rows)
                at, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
                step = 1 << int((end - at).max()).bit_length() >> 1
                while step:
                    to = at + step
                    at = np.where((to <= end) & (held[np.minimum(to, rows) - 1] < kept), to, at)
                    step >>= 1
                hit = np.flatnonzero((at < end) & (held[np.minimum(at, rows - 1)] == kept))
                where = order[lo:hi][hit]
                for i, (name, one) in enumerate(self.single.items()):
                    values[name][where] = columns[i][at[hit]] if kind else one
        return values


@lru_cache(maxsize=MAPPED_FILES)
def _load(path: str, rows: int, kind: str, columns: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    data, buckets = map_file(path), (1 << _bucket_bits(rows)) + 1
    # Wide counts come first, so that all numbers are aligned.
    begin = 8 * rows * columns if kind == "i8" else 0
    first = 0 if kind == "i8" else 4 * (buckets + rows)
    counts = [np.frombuffer(data, kind, rows, first + i * rows * np.dtype(kind).itemsize) for i in range(columns)] if kind else []
    return np.frombuffer(data, "u4", buckets, begin), np.frombuffer(data, "u4", rows, begin + 4 * buckets), counts


def write_counts(folder: str, part: int, bits: int, keys: np.ndarray, columns: list[np.ndarray]) -> list[int]:
    """Write the files of one part, whose keys are distinct and ascending; gives the number of rows of each kind."""
    small = np.max(columns, axis=0) < 256
    single = columns[0] == 1
    found = []
    for kind, chosen in zip(KINDS, (single, small & ~single, ~small & ~single), strict=True):
        held, rows = keys[chosen], int(chosen.sum())
        found.append(rows)
        if not rows:
            continue
        bucket, kept = _split(held, bits, rows)
        places = [np.searchsorted(bucket, np.arange((1 << _bucket_bits(rows)) + 1)).astype(np.uint32), kept]
        counts = [c[chosen].astype(kind) for c in columns] if kind else []
        put_file(f"{folder}/{part:05d}{kind}", lambda stream, arrays=counts + places if kind == "i8" else places + counts: [stream.write(x) for x in arrays])
    return found
