"""Files that tasks write to the shared folder and other tasks read, and sorted hash tables kept in them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorsnap.session import fresh_dir

U64 = np.uint64
#: Files of sorted tables that a worker keeps mapped.  Lookups go through all parts of all tables of a model in turn, so
#: with fewer than these every file would be opened anew for each batch of texts.
MAPPED_FILES = 1 << 14

#: How Arrow names storage for which Hadoop has names of its own.
ARROW_NAMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}


def arrow_path(path: str) -> str:
    """The path of a Hadoop file system as Arrow names it."""
    for hadoop, arrow in ARROW_NAMES.items():
        if path.startswith(hadoop):
            return arrow + path.removeprefix(hadoop).lstrip("/")
    return path


def make_folder(folder: str) -> None:
    files, path = fs.FileSystem.from_uri(arrow_path(folder))
    files.create_dir(path, recursive=True)


def new_folder(spark, name: str) -> str:
    """Make a new folder below the session's shared storage root."""
    folder = fresh_dir(spark, name)
    make_folder(folder)
    return folder


def put_file(path: str, write) -> None:
    """Let `write(stream)` fill the file `path`; it appears whole or not at all, so a repeated task does no harm.

    Spark's readers pass over files that a lost task left unfinished, as their names begin with an underscore.
    """
    files, inner = fs.FileSystem.from_uri(arrow_path(path))
    folder, _, name = inner.rpartition("/")
    unfinished = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished) as stream:
        write(stream)
    files.move(unfinished, inner)


def map_file(path: str) -> pa.Buffer:
    """A file's bytes: memory-mapped on a mounted file system, else read from the store."""
    files, inner = fs.FileSystem.from_uri(arrow_path(path))
    if isinstance(files, fs.LocalFileSystem):
        return pa.memory_map(inner).read_buffer()
    with files.open_input_file(inner) as stream:
        return stream.read_buffer()


class SortedTable(NamedTuple):
    """Rows in ascending order of a 64-bit hash, in one file for each value of the hash's leading bits.

    A file holds the keys and then each value column as plain arrays.  Workers map
    the files into memory, so their pages are shared by the tasks of a machine.
    """

    folder: str
    bits: int
    types: dict[str, str]
    rows: dict[int, int]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Which keys the table holds, and their values (zero for the others)."""
        order = np.argsort(keys)
        asked = keys[order]
        found = np.zeros(len(keys), bool)
        values = {name: np.zeros(len(keys), kind) for name, kind in self.types.items()}
        parts = asked >> U64(64 - self.bits)
        cuts = np.concatenate(([0], np.flatnonzero(parts[1:] != parts[:-1]) + 1, [len(parts)])) if len(parts) else [0]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            part = int(parts[lo])
            if not self.rows.get(part):
                continue
            held, columns = _columns(f"{self.folder}/{part:05d}", self.rows[part], tuple(self.types.items()))
            at = np.minimum(np.searchsorted(held, asked[lo:hi]), len(held) - 1)
            hit = held[at] == asked[lo:hi]
            where = order[lo:hi][hit]
            found[where] = True
            for name, column in columns.items():
                values[name][where] = column[at[hit]]
        return found, values


@lru_cache(maxsize=MAPPED_FILES)
def _columns(path: str, rows: int, types: tuple) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    data, at = map_file(path), 8 * rows
    columns = {}
    for name, kind in types:
        columns[name] = np.frombuffer(data, kind, rows, at)
        at += rows * np.dtype(kind).itemsize
    return np.frombuffer(data, U64, rows), columns


def sort_part(folder: str, part: int, keys: np.ndarray, columns: dict[str, np.ndarray]) -> None:
    """Write one file of a sorted table."""
    order = np.argsort(keys, kind="stable")

    def write(stream) -> None:
        for values in (keys, *columns.values()):
            stream.write(np.ascontiguousarray(values[order]))

    put_file(f"{folder}/{part:05d}", write)


def part_bits(source: DataFrame) -> int:
    """Leading hash bits for tables made from `source`.

    They give at least as many parts as `source` has partitions, which Spark cuts by size, so parts do not grow with
    the data; and as many as the session's shuffles have.
    """
    wanted = max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), source.rdd.getNumPartitions())
    return max(1, (wanted - 1).bit_length())


def write_sorted_table(rows: DataFrame, key: str, types: dict[str, str], name: str, bits: int) -> SortedTable:
    """Store `rows` (a 64-bit hash `key` and number columns) as a sorted table of 2**bits parts; one task sorts each part."""
    folder = new_folder(rows.sparkSession, name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if whole is None:
            return
        keys = whole[key].to_numpy().view(U64)
        part = int(keys[0] >> U64(64 - bits))
        sort_part(folder, part, keys, {c: whole[c].to_numpy().astype(kind, copy=False) for c, kind in types.items()})
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n": pa.array([len(keys)], pa.int64())})

    parts = (
        rows.select(key, *types)
        .repartitionById(1 << bits, F.shiftrightunsigned(key, 64 - bits).cast("int"))
        .mapInArrow(write, "part int, n long")
        .collect()
    )
    return SortedTable(folder, bits, types, {r["part"]: r["n"] for r in parts})
