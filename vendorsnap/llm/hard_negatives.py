"""Hard negatives by exact scores, from float32 matrix products modulo small primes.

A row's components are whole numbers, and its score is its inner product with an anchor.  Matrix libraries are
fastest in float32, which holds whole numbers up to 2**24 only.  So both matrices are reduced modulo several
small primes, such that every product of two reduced rows stays below that.  The products give the scores modulo
each prime, and the Chinese remainder theorem joins them to the exact scores.

Anchors and all rows lie as arrays in the shared folder.  A task scores one group of anchors against one range
of rows, block by block, and keeps the few best rows of each anchor; a Spark window then selects among the
ranges.  Positives are found first, and negatives in a second pass, since the scores that they may have
depend on the positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorsnap.llm.shared_files import map_file, new_folder, put_file
from vendorsnap.llm.word_ids import gather
from vendorsnap.session import materialize

#: Rows that are scored at once.
ROW_BLOCK = 1 << 11
#: Anchors and rows that one task scores, at most.
ANCHOR_GROUP, ROW_RANGE = 1 << 10, 1 << 23
#: Tasks of one scoring pass, at most; a task may take several groups or ranges.
MOST_TASKS = 100_000
#: Whole numbers up to this are exact in float32.
EXACT = 1 << 24
#: Components are this many times those of the vectors, rounded down.
SCALE = 256


class Rules(NamedTuple):
    """How many positives and negatives are taken, and the scores of negatives in hundredths of the positive's."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95


class Vectors(NamedTuple):
    """Rows of one file."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray


class Stored(NamedTuple):
    """Files of rows in a folder: the number of rows in each, and the width and type of their components."""

    folder: str
    rows: dict[int, int]
    width: int
    kind: str

    def load(self, part: int) -> Vectors:
        data, n = map_file(f"{self.folder}/{part}"), self.rows[part]
        return Vectors(np.frombuffer(data, np.int64, n), np.frombuffer(data, np.int64, n, 8 * n), np.frombuffer(data, self.kind, n * self.width, 16 * n).reshape(n, self.width))


@lru_cache(maxsize=16)
def choose_primes(width: int, largest: int) -> tuple[int, ...]:
    """Primes that give scores of up to `largest`, of either sign, from exact products of reduced rows of `width` components."""
    found, product = [], 1
    candidate = min(2 * isqrt(EXACT // max(width, 1)), isqrt(EXACT)) - 1
    while product <= 4 * largest:
        if candidate < 3:
            raise ValueError("the vectors have too many components for exact scores")
        if all(candidate % d for d in range(2, isqrt(candidate) + 1)):
            found.append(candidate)
            product *= candidate
        candidate -= 1
    return tuple(found)


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers modulo a prime, with the remainders around zero."""
    return x - np.rint(x * np.float32(1 / prime)) * np.float32(prime)


def residues(components: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [((components.astype(np.int64) + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(anchors: list[np.ndarray], rows: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all anchors with all rows, from their residues modulo each prime."""
    digits: list[np.ndarray] = []
    total, weight = None, 1
    for a, b, prime in zip(anchors, rows, primes, strict=True):
        # Digits of the score in the mixed number system whose places weigh 1, the first prime, the product of two, and so on.
        digit = centred(a @ b.T, prime)
        for lower, place in zip(digits, primes, strict=False):
            inverse = (pow(place, -1, prime) + prime // 2) % prime - prime // 2
            digit = centred((digit - lower) * np.float32(inverse), prime)
        digits.append(digit)
        total = digit.astype(np.int64) if total is None else total + digit.astype(np.int64) * weight
        weight *= prime
    return total


def best_rows(key: np.ndarray, score: np.ndarray, row_id: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each key, the `keep` rows with the highest scores, ties by smaller id; repeated rows count once."""
    order = np.lexsort((row_id, -score, key))
    key, score, row_id = key[order], score[order], row_id[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (score[1:] != score[:-1]) | (row_id[1:] != row_id[:-1])
    key, score, row_id = key[new], score[new], row_id[new]
    chosen = np.arange(len(key)) - np.searchsorted(key, key) < keep
    return key[chosen], score[chosen], row_id[chosen]


def _last_scores(key: np.ndarray, score: np.ndarray, keep: int, least: np.ndarray) -> np.ndarray:
    """The score that a further row needs for each key: that of the last row kept, or `least` where there is still room."""
    full = np.flatnonzero(np.arange(len(key)) - np.searchsorted(key, key) == keep - 1)
    needed = least.copy()
    needed[key[full]] = score[full]
    return needed


def _store(rows: DataFrame, name: str, width: int, kind: str) -> Stored:
    """Write (id, label, components) with one file for each partition; shorter rows are filled up with zeros."""
    folder = new_folder(rows.sparkSession, name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, components = [], [], []
        for batch in batches:
            lists = batch.column(2)
            length = np.diff(lists.offsets.to_numpy())
            matrix = np.zeros((len(length), width), kind)
            matrix[np.arange(width) < length[:, None]] = lists.flatten().to_numpy()
            for column, values in zip((ids, labels, components), (batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix), strict=True):
                column.append(values)
        n, part = sum(map(len, ids)), TaskContext.get().partitionId()
        if n:
            put_file(f"{folder}/{part}", lambda stream: [stream.write(np.ascontiguousarray(x)) for x in (*ids, *labels, *components)])
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n": pa.array([n], pa.int64())})

    return Stored(folder, {r["part"]: r["n"] for r in rows.mapInArrow(write, "part int, n long").collect()}, width, kind)


def _row_ranges(stored: Stored) -> list[list[tuple[int, int, int]]]:
    """All rows as (file, first row, row after the last), in ranges of about ROW_RANGE rows."""
    ranges, room = [], 0
    for part, n in sorted(stored.rows.items()):
        for low in range(0, n, ROW_RANGE):
            size = min(ROW_RANGE, n - low)
            if size > room:
                ranges.append([])
                room = ROW_RANGE
            ranges[-1].append((part, low, low + size))
            room -= size
    return ranges


Selector = Callable[[int, Vectors, Iterator[tuple[Vectors, np.ndarray]]], pa.RecordBatch]


def _score_tiles(spark: SparkSession, anchors: Stored, rows: Stored, primes: tuple[int, ...], select: Selector, schema: str) -> DataFrame:
    """Let `select(group, anchors, scored blocks)` choose rows for each group of anchors in each range of rows."""
    groups, ranges = sorted(anchors.rows), _row_ranges(rows)
    shared = spark.sparkContext.broadcast((groups, ranges, anchors, rows))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, ranges, anchors, rows = shared.value
        for tile in (t for b in batches for t in b.column(0).to_pylist()):
            group = groups[tile % len(groups)]
            asked = anchors.load(group)
            reduced = residues(asked.components, primes)

            def blocks() -> Iterator[tuple[Vectors, np.ndarray]]:
                for part, low, high in ranges[tile // len(groups)]:
                    held = rows.load(part)
                    for at in range(low, high, ROW_BLOCK):
                        block = Vectors(*(x[at:min(at + ROW_BLOCK, high)] for x in held))
                        yield block, exact_scores(reduced, residues(block.components, primes), primes)

            yield select(group, asked, blocks())

    tiles = len(groups) * len(ranges)
    return spark.range(0, tiles, 1, min(max(1, tiles), MOST_TASKS)).mapInArrow(read, schema)


def _first(rows: DataFrame, keys: list[str], score: str, row_id: str, keep: int) -> DataFrame:
    """Number the rows of each key by score, ties by smaller id, and keep the first few; repeated rows count once."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def find_positives(spark: SparkSession, anchors: Stored, rows: Stored, primes: tuple[int, ...], keep: int) -> DataFrame:
    """(group, anchor_id, positive_id, positive_score): the best other rows with each anchor's label."""

    def select(group: int, asked: Vectors, scored: Iterator[tuple[Vectors, np.ndarray]]) -> pa.RecordBatch:
        least = np.full(len(asked.ids), np.iinfo(np.int64).min)
        best, needed = (np.zeros(0, np.int64),) * 3, least
        for block, scores in scored:
            fits = (scores >= needed[:, None]) & (asked.labels[:, None] == block.labels) & (asked.ids[:, None] != block.ids)
            anchor, row = np.nonzero(fits)
            best = best_rows(*map(np.concatenate, zip(best, (anchor, scores[anchor, row], block.ids[row]), strict=True)), keep)
            needed = _last_scores(*best[:2], keep, least)
        anchor, score, row_id = best
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(anchor), group, np.int32), asked.ids[anchor], row_id, score)], ["group", "anchor_id", "positive_id", "positive_score"])

    found = _score_tiles(spark, anchors, rows, primes, select, "group int, anchor_id long, positive_id long, positive_score long")
    return _first(found, ["group", "anchor_id"], "positive_score", "positive_id", keep).drop("rank")


def store_positives(positives: DataFrame, groups: int) -> Stored:
    """Write the positives of each group of anchors as one file, in order of anchors."""
    folder = new_folder(positives.sparkSession, "positives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        group, anchor, row_id, score = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(4))
        order = np.lexsort((row_id, anchor))
        put_file(f"{folder}/{group[0]}", lambda stream: [stream.write(x[order]) for x in (anchor, row_id, score)])
        yield pa.RecordBatch.from_pydict({"part": pa.array(group[:1]), "n": pa.array([len(group)], pa.int64())})

    parts = positives.repartitionById(groups, "group").mapInArrow(write, "part int, n long").collect()
    return Stored(folder, {r["part"]: r["n"] for r in parts}, 1, "i8")


def find_negatives(spark: SparkSession, anchors: Stored, rows: Stored, positives: Stored, primes: tuple[int, ...], rules: Rules) -> DataFrame:
    """(anchor_id, positive_id, positive_score, negative_id, negative_score, rank): the best rows of other labels in the range of each positive."""

    def select(group: int, asked: Vectors, scored: Iterator[tuple[Vectors, np.ndarray]]) -> pa.RecordBatch:
        wanted = positives.load(group) if group in positives.rows else Vectors(*[np.zeros(0, np.int64)] * 2, np.zeros((0, 1), np.int64))
        score = wanted.components[:, 0]
        low, high = -(-rules.least * score // 100), rules.most * score // 100
        place = np.argsort(asked.ids)
        anchor = place[np.searchsorted(asked.ids, wanted.ids, sorter=place)]
        first, many = np.searchsorted(wanted.ids, asked.ids), np.bincount(anchor, minlength=len(asked.ids))
        best, needed = (np.zeros(0, np.int64),) * 3, low
        highest = np.full(len(asked.ids), np.iinfo(np.int64).min)
        np.maximum.at(highest, anchor, high)
        for block, scores in scored:
            least = np.full(len(asked.ids), np.iinfo(np.int64).max)
            np.minimum.at(least, anchor, needed)
            fits = (scores >= least[:, None]) & (scores <= highest[:, None]) & (asked.labels[:, None] != block.labels)
            at, row = np.nonzero(fits)
            # Each row is looked at once for every positive of its anchor.
            pair, row = gather(np.arange(len(score)), first[at], many[at]), np.repeat(row, many[at])
            found = scores[anchor[pair], row]
            inside = (found >= needed[pair]) & (found <= high[pair])
            best = best_rows(*map(np.concatenate, zip(best, (pair[inside], found[inside], block.ids[row[inside]]), strict=True)), rules.negatives)
            needed = _last_scores(*best[:2], rules.negatives, low)
        pair, found, row_id = best
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (wanted.ids[pair], wanted.labels[pair], score[pair], row_id, found)], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = _score_tiles(spark, anchors, rows, primes, select, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", rules.negatives)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, rules: Rules = Rules(), id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Per anchor and positive, the rows of other labels that score highest within a share of the positive's score.

    Gives anchor_id, positive_id, rank, negative_id, positive_score and negative_score.  A vector's components count
    as `floor(256 * x)`.  Positives are the anchor's best other rows of its label; ties go to the smaller id.
    Rows with a null id or label, a null vector, or a null or infinite component or NaN take no part.  Shorter vectors
    are filled up with zeros.  Repeated rows count once; of different anchors with one id, the least one counts.
    Raises ValueError where scores could pass 2**61.
    """
    spark = rows.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taken = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("components"), is_anchor.alias("asked"),
    )
    squares = F.aggregate("components", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    facts = taken.agg(F.max(F.size("components")).alias("width"), F.max(squares).alias("norm"), F.count_if("asked").alias("anchors")).first()
    width, largest = facts["width"] or 0, int((facts["norm"] or 0) * 1.000001) + 1
    if largest > 1 << 61:
        raise ValueError("the vectors' components are too large for exact scores")
    primes = choose_primes(width, largest)
    kind = np.min_scalar_type(-isqrt(largest) - 1).str
    groups = max(-(-facts["anchors"] // ANCHOR_GROUP), min(2 * spark.sparkContext.defaultParallelism, -(-facts["anchors"] // 64)), 1)
    least = taken.where("asked").groupBy("id").agg(F.min(F.struct("label", "components")).alias("row")).select("id", "row.*")
    anchors = _store(least.repartitionById(groups, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")), "anchors", width, kind)
    held = _store(taken.drop("asked"), "rows", width, kind)
    positives = store_positives(find_positives(spark, anchors, held, primes, rules.positives), groups)
    return materialize(find_negatives(spark, anchors, held, positives, primes, rules)).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
