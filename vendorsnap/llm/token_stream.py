"""Token ids of a corpus as equal-length sequences in Arrow stream files.

Documents follow each other in ascending order of their ids, each closed by an end id,
and are cut into sequences of one length.  Each distinct word is encoded once.  A file holds record batches with two columns
of fixed-size lists: `ids`, and `mask`, which is false where the last sequence of a file
is filled up.  Mapped into memory, any sequence is a slice of the file, without a copy.
Beside each `<n>.arrows` lies `<n>.documents.arrows` with each document's place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vendorsnap.llm.shared_files import map_file, new_folder, put_file
from vendorsnap.llm.word_ids import encode_distinct_words
from vendorsnap.llm.words import find_words, text_slices
from vendorsnap.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE = 2048
BATCH_SEQUENCES = 256

DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class TokenStream(NamedTuple):
    """The files of a token stream: for each, its path without ending and the ids in all files before it."""

    files: list[tuple[str, int]]
    sequence: int


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_type(tokenizer: Tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def encode_words(definition: str, words: list[str]) -> list[list[int]]:
    """Ids of each word by itself: the tokenizer drops white space and never joins words across it."""
    return [e.ids for e in _tokenizer(definition).encode_batch_fast(words, add_special_tokens=False)]


def write_token_stream(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, sequence: int = SEQUENCE,
                       id_col: str = "doc_id", text_col: str = "text") -> TokenStream:
    """Encode whole texts and write them in ascending order of their ids, one file per task.

    `tokenizer_path` is a definition for the tokenizers library that drops white space.  Null and empty texts
    consist of the end id.  Rows that repeat an id are all written, in order of their texts; a null id comes first.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    folder = new_folder(spark, "token-stream")
    shared = spark.sparkContext.broadcast(definition)
    tokenizer = Tokenizer.from_str(definition)
    kind = id_type(tokenizer)
    known = encode_distinct_words(docs, text_col, find_words, lambda words: encode_words(shared.value, words), tokenizer.get_vocab_size())
    schema = pa.schema([(name, pa.list_(item, sequence)) for name, item in (("ids", pa.from_numpy_dtype(kind)), ("mask", pa.bool_()))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = ((batch.column(0).slice(low, high - low), offsets, data) for batch in batches for low, high, offsets, data in text_slices(batch.column(1)))
        first = next(slices, None)
        if first is None:
            return
        path = f"{folder}/{TaskContext.get().partitionId():06d}"
        places = []

        def record(ids: np.ndarray, used: int) -> pa.RecordBatch:
            mask = pa.array(np.arange(len(ids)) < used)
            return pa.record_batch([pa.FixedSizeListArray.from_arrays(x, type=t) for x, t in ((pa.array(ids), schema[0].type), (mask, schema[1].type))], schema)

        def sequences(stream) -> None:
            width, waiting, at = np.dtype(kind).itemsize * sequence, b"", 0
            with pa.ipc.new_stream(stream, schema) as out:
                for doc_ids, offsets, data in chain([first], slices):
                    words = find_words(offsets, data)
                    counts, ids = known.find(words)
                    ends = np.concatenate(([0], np.cumsum(counts)))[words.first[1:]]
                    ids = np.insert(ids.astype(kind), ends, end_id)
                    ends += np.arange(1, len(ends) + 1) + at
                    starts = np.concatenate(([at], ends[:-1]))
                    places.append(pa.record_batch([doc_ids, pa.array(starts), pa.array(ends - starts)], DOCUMENTS))
                    at = int(ends[-1])
                    waiting += ids.tobytes()
                    while len(waiting) >= width * BATCH_SEQUENCES:
                        out.write_batch(record(np.frombuffer(waiting, kind, sequence * BATCH_SEQUENCES), sequence * BATCH_SEQUENCES))
                        waiting = waiting[width * BATCH_SEQUENCES:]
                rest = np.frombuffer(waiting, kind)
                if len(rest):
                    out.write_batch(record(np.pad(rest, (0, -len(rest) % sequence)), len(rest)))

        def documents(stream) -> None:
            with pa.ipc.new_stream(stream, DOCUMENTS) as out:
                for batch in places:
                    out.write_batch(batch)

        put_file(f"{path}.arrows", sequences)
        put_file(f"{path}.documents.arrows", documents)
        last = places[-1]
        yield pa.RecordBatch.from_pydict({"path": [path], "n": [last["start"][-1].as_py() + last["n_tokens"][-1].as_py()]})

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = sorted((r["path"], r["n"]) for r in ordered.mapInArrow(write, "path string, n long").collect())
    before = np.cumsum([0, *(n for _, n in written)]).tolist()
    return TokenStream([(path, start) for (path, _), start in zip(written, before, strict=False)], sequence)


def open_sequences(path: str) -> pa.Table:
    """The sequences of one file as a table over the mapped file."""
    return pa.ipc.open_stream(map_file(f"{path}.arrows")).read_all()


def document_ids(path: str) -> Iterator[tuple[int | None, int, list[np.ndarray]]]:
    """Each document of a file: its id, its place in the file, and its ids as one or more views of the file."""
    chunks = [chunk.values.to_numpy() for chunk in open_sequences(path)["ids"].chunks]
    size = len(chunks[0]) if chunks else 1
    for batch in pa.ipc.open_stream(map_file(f"{path}.documents.arrows")):
        for doc_id, start, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            end = start + n
            yield doc_id, start, [chunks[k][max(0, start - k * size):end - k * size] for k in range(start // size, (end - 1) // size + 1)]


def read_token_stream(spark: SparkSession, stream: TokenStream) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before it), n_tokens and a CRC-32 of the ids as 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                rows = []
                for doc_id, start, views in document_ids(path):
                    check = 0
                    for view in views:
                        check = zlib.crc32(view.astype("<u4"), check)
                    rows.append((doc_id, before + start, sum(map(len, views)), check))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.createDataFrame(stream.files, "path string, before long").repartition(max(1, len(stream.files)))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_stream(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token stream and return what its files hold of each."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_token_stream(spark, write_token_stream(read_table(spark, root, "documents"), path))
