"""SentencePiece encoding and decoding of a corpus, with each distinct piece of text segmented once.

A model whose pieces have their white space marker only at the front never joins characters across the
place before a marker, nor a line feed with anything.  So a text is cut there, each distinct cut-out word is
segmented once, and the ids are joined back by position.  Decoding puts the texts of the pieces one after
another.  Both give what the sentencepiece library gives for whole texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vendorsnap.llm.word_ids import encode_distinct_words, gather
from vendorsnap.llm.words import Words, text_slices
from vendorsnap.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
SPACE, LINE_FEED = 0x20, 0x0A
#: Lists of ids that are decoded at once.
DECODED_LISTS = 256


class Pieces(NamedTuple):
    """A model and the bytes of its pieces: piece i is `text[start[i]:start[i] + length[i]]`."""

    processor: SentencePieceProcessor
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    #: Pieces that are not text: control and unknown ones, and bytes that are no characters by themselves.
    special: np.ndarray


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    """Read a model; raises ValueError where its words cannot be segmented one by one."""
    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(re.search(f"[^{MARKER}]{MARKER}|.\\n|\\n.", name, re.DOTALL) for name in names):
        raise ValueError("pieces of this model may cross word borders")
    if processor.encode("a  b ", out_type=str) != [f"{MARKER}a", MARKER, f"{MARKER}b", MARKER]:
        raise ValueError("this model does not keep white space as it is")
    texts = [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace(MARKER, " ").encode() for i, name in enumerate(names)]
    length = np.array([len(t) for t in texts])
    special = np.array([processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) and t[0] > 0x7F for i, t in enumerate(texts)])
    return Pieces(processor, np.frombuffer(b"".join(texts), np.uint8), np.cumsum(length) - length, length, special)


def marked_words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """Cut texts before each run of spaces and around each line feed; nothing is left out."""
    space, feed = data == SPACE, data == LINE_FEED
    border = space | feed
    border[1:] = (space[1:] & ~space[:-1]) | feed[1:] | feed[:-1]
    border[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(border)
    return Words(data, np.searchsorted(start, offsets), start, np.append(start[1:], len(data))[: len(start)])


def segment_words(model: bytes, words: list[str]) -> list[list[int]]:
    """Ids of each word as they are within a text: behind a line feed, whose marker and own id are left out again."""
    return [ids[2:] for ids in load_pieces(model).processor.encode(["\n" + word for word in words], num_threads=1)]


def encode(docs: DataFrame, model_path: str, text_col: str = "text", into: str = "ids") -> DataFrame:
    """Add the ids of each whole text and the end id, as the sentencepiece library gives them without sampling.

    Null and empty texts consist of the end id.  All rows and columns stay (one named `into` is replaced).
    """
    with open(model_path, "rb") as file:
        model = file.read()
    processor = load_pieces(model).processor
    end_id = processor.eos_id()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # A marker stands before every text, and markers in a text are the same as spaces.
    marked = F.when(F.col(text_col) != "", F.concat(F.lit(" "), F.replace(F.col(text_col), F.lit(MARKER), F.lit(" "))))
    known = encode_distinct_words(docs.select(marked.alias("text")), "text", marked_words, lambda words: segment_words(shared.value, words), processor.get_piece_size())

    @F.arrow_udf("array<int>")
    def read(texts: pa.Array) -> pa.Array:
        found, ends, before = [], [np.zeros(1, np.int32)], 0
        for _, _, offsets, data in text_slices(texts):
            words = marked_words(offsets, data)
            counts, ids = known.find(words)
            end = np.concatenate(([0], np.cumsum(counts)))[words.first[1:]]
            found.append(np.insert(ids.astype(np.int32), end, end_id))
            ends.append((end + np.arange(1, len(end) + 1) + before).astype(np.int32))
            before = int(ends[-1][-1])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends)), pa.array(np.concatenate(found) if found else [], pa.int32()))

    return docs.withColumn(into, read(marked))


def decode_lists(pieces: Pieces, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    """The text of each list of ids, which `offsets` cuts out of `ids`."""
    end_id = pieces.processor.eos_id()
    length = np.where(ids == end_id, 0, pieces.length[ids])
    data = gather(pieces.text, pieces.start[ids], length)
    at = np.concatenate(([0], np.cumsum(length)))[offsets]
    # The marker before a text is no part of it.
    some = np.flatnonzero(offsets[1:] > offsets[:-1])
    marked = np.zeros(len(at) - 1, np.int64)
    marked[some] = (length[offsets[some]] > 0) & (pieces.text[pieces.start[ids[offsets[some]]]] == SPACE)
    unusual = np.concatenate(([0], np.cumsum(pieces.special[ids] & (ids != end_id))))[offsets]
    begins_unusual = np.zeros(len(marked), bool)
    begins_unusual[some] = (ids[offsets[some]] == end_id) & (np.diff(offsets)[some] > 1)
    whole = data.tobytes()
    texts = [whole[a:b] for a, b in zip((at[:-1] + marked).tolist(), at[1:].tolist(), strict=True)]
    for row in np.flatnonzero((np.diff(unusual) > 0) | begins_unusual).tolist():
        texts[row] = pieces.processor.decode(ids[offsets[row]:offsets[row + 1]].tolist()).encode()
    return pa.array(texts, pa.binary()).cast(pa.string())


def decode(rows: DataFrame, model_path: str, ids_col: str = "ids", into: str = "text") -> DataFrame:
    """Add the text that each list of ids stands for; a null or empty list gives an empty text."""
    with open(model_path, "rb") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def read(lists: pa.Array) -> pa.Array:
        pieces, out = load_pieces(shared.value), []
        lists = pc.fill_null(lists, pa.scalar([], lists.type))
        for low in range(0, len(lists), DECODED_LISTS):
            part = lists.slice(low, DECODED_LISTS)
            offsets = part.offsets.to_numpy()
            out.append(decode_lists(pieces, offsets - offsets[0], part.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy()))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return rows.withColumn(into, read(F.col(ids_col)))


def sentence_piece_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of ids, and digests of the ids and of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    found = decode(encode(read_table(spark, root, "documents").select("doc_id", "text"), path), path, into="decoded")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
