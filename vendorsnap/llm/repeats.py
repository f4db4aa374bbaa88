"""Removing long passages that an earlier document already holds, found by recompression.

Recompression renames a text in rounds.  A round first names runs of one symbol,
then pairs of neighbours: every symbol belongs to a left or a right half of the
alphabet, and a left symbol followed by a right one becomes one new symbol.  Here a
name is a hash of what it stands for, so all tasks give the same name to the same
words and a round needs no exchange.  Equal passages thus get equal symbols inside;
only near their ends do the surroundings matter.  Each symbol carries the stretch of
words that its forming looked at, which tells exactly where this holds.

Symbols of the last round cover about eight words.  Those found in one document only
rule out the windows around them; what is left are nearly only true repeats, whose
windows are then compared as whole word sequences by two 64-bit hashes.  The work
grows with the text, whatever the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.llm.shared_files import SortedTable, part_bits, write_sorted_table
from vendorsnap.llm.words import Words, find_words, mix, text_slices
from vendorsnap.sources.tables import read_table

U64 = np.uint64
WINDOW = 50
ROUNDS = 7
#: Rounds that name runs before pairs.
RUN_ROUNDS = (0, 3)
_LAST = np.iinfo(np.int64).max


def interior_symbols(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names in the last round, and the words (from, to) that each depends on; only those that fit into a window.

    Before and after each text stands a mark wider than a window, so that nothing that
    looked across a text's ends fits.
    """
    texts = len(first) - 1
    place = np.arange(len(hashes)) + np.repeat(np.arange(1, texts + 1), np.diff(first)) * (window + 1)
    marks = first + np.arange(texts + 1) * (window + 1)
    order = np.argsort(np.concatenate((place, marks)), kind="stable")
    name = np.concatenate((hashes, mix(marks.astype(U64))))[order]
    low = np.concatenate((place, marks))[order]
    high = np.concatenate((place + 1, marks + window + 1))[order]
    for step in range(ROUNDS if texts else 0):
        if step in RUN_ROUNDS:
            begin = np.flatnonzero(np.concatenate(([True], name[1:] != name[:-1])))
            length = np.diff(np.append(begin, len(name)))
            last = begin + length - 1
            low, high = low[np.maximum(begin - 1, 0)], high[np.minimum(last + 1, len(name) - 1)]
            name = np.where(length > 1, mix(name[begin] ^ mix(length.astype(U64))), name[begin])
        left = (mix(name + U64(step + 1)) & U64(1)).astype(bool)
        paired = np.append(left[:-1] & ~left[1:], False)
        after = np.concatenate(([False], paired[:-1]))
        # A left symbol has looked at its right neighbour, a right one at its left neighbour.
        low = np.where(left, low, np.append(low[:1], low[:-1]))
        high = np.where(left, np.append(high[1:], high[-1:]), high)
        name = np.where(paired, mix(name * U64(3) + np.append(name[1:], name[-1:])), name)
        name, low, high = name[~after], low[~after], high[~after]
    fits = high - low <= window
    # Two symbols that stand for the same words at different rounds may differ in what they looked at.
    name = mix(name ^ mix((high - low).astype(U64)))
    shift = np.searchsorted(marks, low[fits]) * (window + 1)
    return name[fits], low[fits] - shift, high[fits] - shift


def _window_starts(words: Words, window: int) -> np.ndarray:
    """Whether a whole window starts at each word."""
    ends = np.repeat(words.first[1:], words.counts())
    return np.arange(len(words.start)) + window <= ends


def _candidates(words: Words, hashes: np.ndarray, shared: SortedTable, window: int) -> np.ndarray:
    """First words of windows in which every symbol occurs in several documents."""
    name, low, high = interior_symbols(hashes, words.first, window)
    alone = ~shared.find(name)[0]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, np.maximum(high[alone] - window, 0), 1)
    np.add.at(change, low[alone] + 1, -1)
    return np.flatnonzero(_window_starts(words, window) & (np.cumsum(change)[:-1] == 0))


def _window_hashes(hashes: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the word sequence of each window."""
    one, two = np.zeros(len(starts), U64), np.zeros(len(starts), U64)
    other = mix(hashes ^ U64(0xD6E8FEB86659FD93))
    for i in range(window):
        one = one * U64(0x9E3779B97F4A7C15) + hashes[starts + i]
        two = two * U64(0xC2B2AE3D27D4EB4F) + other[starts + i]
    return mix(one), mix(two)


def _first_and_last(keys: list[np.ndarray], ids: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct keys with their smallest and largest id."""
    order = np.lexsort((ids, *keys[::-1]))
    keys, ids = [k[order] for k in keys], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    begin = np.flatnonzero(new)
    return [k[begin] for k in keys], ids[begin], ids[np.append(begin[1:], len(ids))[: len(begin)] - 1]


def _ids(column: pa.Array) -> np.ndarray:
    """Document ids, null as the largest number: such a document is later than all others."""
    return column.cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Words]]:
    ids = _ids(batch.column(0))
    for low, high, offsets, data in text_slices(batch.column(1)):
        yield ids[low:high], find_words(offsets, data)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut each word that lies in a window of `window` words which also starts in a document with a smaller id.

    Gives one row per input row: doc_id, n_words, n_removed, kept_text (kept words
    joined by one space) and kept_sha256.  Windows are judged on the input texts.
    Null and empty texts have no words; rows that repeat an id count as one document,
    so they keep what only they share; a null id counts as the largest.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    bits = part_bits(source)

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words in _slices(batch):
                name, low, _ = interior_symbols(words.hashes(), words.first, window)
                owner = ids[np.searchsorted(words.first, low, "right") - 1]
                (name,), lowest, highest = _first_and_last([name], owner)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (name.view(np.int64), lowest, highest)], ["name", "lowest", "highest"])

    def in_several(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest")).where("lowest < highest")

    found = in_several(source.mapInArrow(symbols, "name long, lowest long, highest long"), "name")
    shared = write_sorted_table(found, "name", {}, "shared-symbols", bits)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words in _slices(batch):
                hashes = words.hashes()
                starts = _candidates(words, hashes, shared, window)
                owner = ids[np.searchsorted(words.first, starts, "right") - 1]
                (one, two), lowest, highest = _first_and_last(list(_window_hashes(hashes, starts, window)), owner)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (one.view(np.int64), two.view(np.int64), lowest, highest)], ["one", "two", "lowest", "highest"])

    found = in_several(source.mapInArrow(windows, "one long, two long, lowest long, highest long"), "one", "two")
    repeated = write_sorted_table(found, "one", {"two": "int64", "lowest": "int64"}, "repeated-windows", bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(0)
            done = 0
            for ids, words in _slices(batch):
                hashes = words.hashes()
                starts = _candidates(words, hashes, shared, window)
                one, two = _window_hashes(hashes, starts, window)
                known, at = repeated.find(one)
                owner = ids[np.searchsorted(words.first, starts, "right") - 1]
                starts = starts[known & (at["two"].view(U64) == two) & (at["lowest"] < owner)]
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                kept = np.cumsum(change)[:-1] == 0
                data = words.data.tobytes()
                spans = list(zip(words.start.tolist(), words.end.tolist(), strict=True))
                texts, removed = [], []
                for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    here = kept[low:high]
                    removed.append(high - low - int(here.sum()))
                    texts.append(b" ".join([data[a:b] for (a, b), stays in zip(spans[low:high], here.tolist(), strict=True) if stays]))
                yield pa.RecordBatch.from_arrays([
                    given.slice(done, len(ids)), pa.array(words.counts(), pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(texts, pa.binary()).cast(pa.string()), pa.array([sha256(t).hexdigest() for t in texts], pa.string()),
                ], ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])
                done += len(ids)

    return source.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words cut as repeats of earlier documents, and a digest of what stays."""
    return remove_repeats(read_table(spark, root, "documents")).drop("kept_text")
