"""Finding benchmark questions and answers in documents with an Aho-Corasick automaton.

Items and documents are brought to the same form: A-Z in lower case, and one space
for everything in ASCII that is neither a letter nor a digit.  A window is a number of
consecutive words of an item.  All windows form one automaton, which reads each text
once, however many items there are.  Places found are mapped back to the given text.

Items are written to the shared folder in blocks of bounded size and each worker builds
its automaton from there, so a benchmark never passes through the driver.  Only
benchmarks of more than one block need several automata.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.llm.shared_files import map_file, new_folder, put_file
from vendorsnap.sources.tables import read_table

WINDOW = 10
BLOCK_BYTES = 16 << 20

#: A word in a text before lower-casing: ASCII letters and digits, and all beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLAIN_FORM = bytes(b + 32 if 0x41 <= b <= 0x5A else 32 if b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F else b for b in range(256))

RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"


def plain_words(text: str | None) -> list[bytes]:
    """Words of a text in the form that is compared."""
    return (text or "").encode().translate(_PLAIN_FORM).split()


def item_windows(words: list[bytes], window: int) -> list[list[bytes]]:
    """Every `window` consecutive words; an item of fewer words, but not none, is one window."""
    return [words[i:i + window] for i in range(max(1, len(words) - window + 1))] if words else []


def write_items(benchmark: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Write the items in blocks of about BLOCK_BYTES of text and return the blocks' paths."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    folder = new_folder(spark, "benchmark-items")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b["item"].to_pylist(), b["text"].to_pylist(), strict=True)]
        if rows:
            path = f"{folder}/{sha256(repr(rows).encode()).hexdigest()}"
            put_file(path, lambda stream: stream.write(pickle.dumps(rows)))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    blocks = items.repartition(1 + size // BLOCK_BYTES).mapInArrow(write, "path string").collect()
    return sorted(r["path"] for r in blocks)


@lru_cache(maxsize=2)
def _automaton(path: str, window: int) -> ahocorasick.Automaton | None:
    """Windows with a space on either side; each leads to its number of words and the items that have it."""
    owners = defaultdict(set)
    for item, text in pickle.loads(map_file(path)):
        for words in item_windows(plain_words(text), window):
            owners[b" ".join(words).decode()].add(item)
    automaton = ahocorasick.Automaton()
    for text, items in owners.items():
        automaton.add_word(f" {text} ", (text.count(" ") + 1, tuple(items)))
    automaton.make_automaton()
    return automaton if owners else None


def find_items(blocks: list[str], window: int = WINDOW):
    """A column function: what a text shares with the items, as a struct of n_words, n_hit, items and spans."""

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        n_words, n_hit, items, spans = [], [], [], []
        automata = [a for path in blocks if (a := _automaton(path, window))]
        for value in texts:
            text = value.as_py() or ""
            words = plain_words(text)
            plain = f" {b' '.join(words).decode()} "
            found, hit = set(), bytearray(len(words))
            for automaton in automata:
                place = word = 0
                for end, (length, owners) in automaton.iter(plain):
                    # `word` counts the words that end before the space at `end`.
                    word += plain.count(" ", place + 1, end + 1)
                    place = end
                    hit[word - length:word] = b"\x01" * length
                    found.update(owners)
            n_words.append(len(words))
            n_hit.append(sum(hit))
            items.append(sorted(found))
            spans.append(_spans(text, hit) if found else [])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["n_words", "n_hit", "items", "spans"],
        )

    return scan


def _spans(text: str, hit: bytearray) -> list[dict[str, int]]:
    """Stretches of hit words as character offsets of the given text."""
    spans, before = [], 0
    for word, now in zip(WORD.finditer(text), hit, strict=True):
        if now and before:
            spans[-1]["end"] = word.end()
        elif now:
            spans.append({"start": word.start(), "end": word.end()})
        before = now
    return spans


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, into: str = "found", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Add a struct column `into`: n_words, n_hit (words inside a window of an item), items and spans.

    All rows and columns stay (a column of that name is replaced).  Null and empty texts have no words and match nothing.
    Items without words match nothing; items that repeat an id count as one; a null id is written as empty text.
    """
    found: Column = find_items(write_items(benchmark, item_col, item_text_col), window)(F.col(text_col))
    return docs.withColumn(into, found)


def uncontaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their columns."""
    return mark_contaminated(docs, benchmark, into="_found").where("_found.n_hit = 0").drop("_found")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items found."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = mark_contaminated(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "found").select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )
