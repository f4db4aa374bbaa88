"""Near-duplicate documents by SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most three bits agree in at least five of
their eight bytes.  The index lists fingerprints by the bytes at given positions.  One
position alone would list 1/256 of the corpus at each entry, so an entry stands for four
positions: the fourteen sets of four whose numbers have the exclusive-or zero.  Any five
agreeing positions contain one of these sets whole, so no pair is missed.  Within an
entry the agreeing bytes of each pair are tallied, pairs below the guaranteed number are
dropped, and the others are verified by their differing bits.

Equal fingerprints are one node, and an entry gives a tree of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.llm.components import local_roots
from vendorsnap.operators.components import component_labels
from vendorsnap.operators.joins import anti_join_checked
from vendorsnap.session import materialize
from vendorsnap.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 3
SEED = 42
POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
#: Links held before a task reduces them to a tree.
HELD_LINKS = 1 << 20
_LAST = np.iinfo(np.int64).max


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles, repeats included.

    A-Z count as lower case.  A text of fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist(), strict=True)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, bits) of every row; a null id stands as the largest number."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("doc_id")
    return docs.select(ids, F.col(text_col).alias("text")).mapInArrow(read, "doc_id long, bits long")


def links_in_entries(key: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with equal keys (in sorted order) whose bits differ in at most `max_bits` places, step by step."""
    ends = np.searchsorted(key, key, "right")
    row, step = np.arange(len(key)), 1
    while len(row := row[row + step < ends[row]]):
        differ = bits[row] ^ bits[row + step]
        tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        enough = tally >= 8 - max_bits
        near = np.flatnonzero(enough)[np.bitwise_count(differ[enough]) <= max_bits]
        yield row[near], row[near] + step
        step += 1


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between nodes (doc_id, bits) at most `max_bits` (up to 3) apart; enough of them to join each group."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index is complete for up to 3 differing bits")
    byte = lambda i, to: F.shiftleft(F.shiftrightunsigned("bits", 8 * i).bitwiseAND(F.lit(0xFF)), 8 * to)
    entry = lambda n, at: sum((byte(i, to) for to, i in enumerate(at)), F.lit(n << 32).cast("long"))
    index = nodes.select("doc_id", "bits", F.explode(F.array(*(entry(n, at) for n, at in enumerate(POSITIONS)))).alias("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        whole = pa.Table.from_batches(held)
        key, doc_id, bits = (whole[c].to_numpy() for c in ("key", "doc_id", "bits"))
        order = np.lexsort((doc_id, key))
        key, doc_id, bits = key[order], doc_id[order], bits[order].view(np.uint64)
        a, b, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

        def tree() -> tuple[np.ndarray, np.ndarray]:
            root = local_roots(np.concatenate(a), np.concatenate(b), len(key))
            tied = np.flatnonzero(root != np.arange(len(key)))
            return tied, root[tied]

        for left, right in links_in_entries(key, bits, max_bits):
            a.append(left)
            b.append(right)
            size += len(left)
            if size > HELD_LINKS:
                left, right = tree()
                a, b, size = [left], [right], 0
        left, right = tree()
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[left]), pa.array(doc_id[right])], ["a", "b"])

    return index.repartition("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest id reachable over near fingerprints.

    Texts without words have the fingerprint 0 and link like others.  Rows that repeat an id are all returned;
    with different texts they may be in different components.  A null id counts as the largest: its component is null only if no other id is in it.
    """
    prints = materialize(with_fingerprints(docs, shingle, id_col, text_col))
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    # Fingerprints name the nodes, since those of several rows without an id have no id to tell them apart.
    labels = component_labels(near_links(nodes.select(F.col("bits").alias("doc_id"), "bits"), max_bits))
    grouped = materialize(nodes.join(labels, nodes["bits"] == labels["node"], "left").select("bits", "first", F.coalesce("label", "bits").alias("group")))
    least = grouped.groupBy("group").agg(F.min("first").alias("component"))
    joined = grouped.join(least, "group").select("bits", "component")
    real = lambda c: F.when(F.col(c) != _LAST, F.col(c))
    return prints.join(joined, "bits").select(
        real("doc_id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), real("component").alias("component_id"),
    )


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all columns.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    later = materialize(near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct())
    return anti_join_checked(docs, later, ["doc_id"])


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
