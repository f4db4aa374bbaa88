"""Token ids of the distinct words of a corpus, each encoded once and then looked up by position.

Where a tokenizer never joins anything across word borders, a text's ids are those of its words
one after another.  Tasks find the distinct words of their texts and send each to the task that owns
its hash, which encodes it once and stores its ids in a sorted table in the shared folder.
Other tasks map that table into memory, so no word is sent or encoded again.

A word is known by a 64-bit hash.  Among a billion different words, two share one with a chance of 3 %.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vendorsnap.llm.shared_files import map_file, new_folder, part_bits, put_file
from vendorsnap.llm.words import Words, text_slices

U64 = np.uint64
#: Words that a task remembers to have passed on already.
REMEMBERED_WORDS = 1 << 20
#: Bytes of new words that a task holds before it passes them on.
HELD_BYTES = 1 << 23
#: Words that are encoded in one call.
ENCODED_WORDS = 1 << 12

#: Cuts texts, given as offsets and bytes, into words.
Cutter = Callable[[np.ndarray, np.ndarray], Words]
#: Gives the ids of each of several words.
Encoder = Callable[[list[str]], list[list[int]]]


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs of `values` that begin at `start`, one after another."""
    ends = np.cumsum(length)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)]


class WordIds(NamedTuple):
    """Sorted word hashes in one file for each value of their leading bits, with the end of each word's ids, and the ids."""

    folder: str
    bits: int
    parts: dict[int, int]
    kind: str

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all their ids in order."""
        asked, at = np.unique(words.hashes(), return_inverse=True)
        ids, lengths = [np.zeros(0, self.kind)], [np.zeros(0, np.int64)]
        parts = asked >> U64(64 - self.bits)
        for part in np.unique(parts).tolist():
            held, ends, known = _part(f"{self.folder}/{part:05d}", self.parts[part], self.kind)
            row = np.searchsorted(held, asked[np.searchsorted(parts, part):np.searchsorted(parts, part, "right")])
            begin = np.where(row > 0, ends[row - 1], 0).astype(np.int64)
            lengths.append(ends[row] - begin)
            ids.append(gather(known, begin, lengths[-1]))
        length, ids = np.concatenate(lengths), np.concatenate(ids)
        start = np.cumsum(length) - length
        return length[at], gather(ids, start[at], length[at])


@lru_cache(maxsize=4096)
def _part(path: str, rows: int, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = map_file(path)
    return np.frombuffer(data, U64, rows), np.frombuffer(data, "u4", rows, 8 * rows), np.frombuffer(data, kind, -1, 12 * rows)


def distinct_words(texts: DataFrame, cut: Cutter, bits: int) -> DataFrame:
    """(part, words, lengths): words of a table with one text column by the leading bits of their hashes, many to a row.

    Nearly all repeats within a task are left out.
    """

    def rows(held: list[np.ndarray], found: list[bytes], lengths: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes, length, data = np.concatenate(held), np.concatenate(lengths), np.frombuffer(b"".join(found), np.uint8)
        order = np.argsort(hashes)
        start = (np.cumsum(length) - length)[order]
        parts, length = (hashes[order] >> U64(64 - bits)).astype(np.int32), length[order]
        data, ends = gather(data, start, length).tobytes(), np.concatenate(([0], np.cumsum(length)))
        first = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))
        spans = list(zip(first.tolist(), [*first[1:].tolist(), len(parts)], strict=True))
        yield pa.RecordBatch.from_arrays([
            pa.array(parts[first]), pa.array([data[ends[a]:ends[b]] for a, b in spans], pa.binary()),
            pa.array([length[a:b].astype("u4").tobytes() for a, b in spans], pa.binary()),
        ], ["part", "words", "lengths"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed, held, size = np.zeros(0, U64), ([], [], []), 0
        for batch in batches:
            for _, _, offsets, data in text_slices(batch.column(0)):
                words = cut(offsets, data)
                hashes, first = np.unique(words.hashes(), return_index=True)
                if len(passed):
                    new = passed[np.minimum(np.searchsorted(passed, hashes), len(passed) - 1)] != hashes
                    hashes, first = hashes[new], first[new]
                length = words.end[first] - words.start[first]
                for column, values in zip(held, (hashes, gather(words.data, words.start[first], length).tobytes(), length), strict=True):
                    column.append(values)
                size += int(length.sum())
                passed = np.sort(np.concatenate((passed, hashes))) if len(passed) < REMEMBERED_WORDS else hashes
                if size >= HELD_BYTES:
                    yield from rows(*held)
                    held, size = ([], [], []), 0
        if size:
            yield from rows(*held)

    return texts.mapInArrow(read, "part int, words binary, lengths binary")


def encode_distinct_words(docs: DataFrame, text_col: str, cut: Cutter, encode: Encoder, vocabulary: int) -> WordIds:
    """Encode each distinct word of all texts once; null texts have none.  Ids are below `vocabulary`."""
    kind = np.min_scalar_type(vocabulary - 1).str
    folder, bits = new_folder(docs.sparkSession, "word-ids"), part_bits(docs)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        part = held[0]["part"][0].as_py()
        data, length = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for b in held for x in b[name]]) for name, kind in (("words", "u1"), ("lengths", "u4")))
        ends = np.cumsum(length, dtype=np.int64)
        words = Words(data, np.array([0, len(ends)]), ends - length, ends)
        hashes, first = np.unique(words.hashes(), return_index=True)
        spans, ids, lengths = list(zip(words.start[first].tolist(), ends[first].tolist(), strict=True)), [], []
        for at in range(0, len(spans), ENCODED_WORDS):
            found = encode([data[a:b].tobytes().decode() for a, b in spans[at:at + ENCODED_WORDS]])
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), kind, int(lengths[-1].sum())))
        put_file(f"{folder}/{part:05d}", lambda stream: [stream.write(x) for x in (hashes, np.cumsum(np.concatenate(lengths)).astype("u4"), *ids)])
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n": pa.array([len(hashes)], pa.int64())})

    parts = (
        distinct_words(docs.select(text_col), cut, bits).repartitionById(1 << bits, "part")
        .mapInArrow(write, "part int, n long").collect()
    )
    return WordIds(folder, bits, {r["part"]: r["n"] for r in parts}, kind)
