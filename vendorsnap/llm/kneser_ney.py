"""An interpolated modified Kneser-Ney model of any order from two, counted in Spark and kept in small hash tables.

Tokens are words with A-Z in lower case; an end token closes each text.  Each distinct token first
gets a number, low for frequent ones.  Then tasks count the n-grams of their texts and send them, in
bulk and packed, to the task that owns the hash range of the context, which is all words but the last.
That task writes two tables: n-gram counts, and for each context its count and how many successors it
has once, twice, or more often.  Shorter n-grams count by how many different words precede them.  So each
order takes one exchange, of what the order above it has already added up.

Scoring maps the tables into memory, so a worker needs only the pages it touches and
a model may be larger than its memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.llm.count_tables import CountTable, write_counts
from vendorsnap.llm.shared_files import SortedTable, new_folder, part_bits, sort_part
from vendorsnap.llm.words import Words, find_words, mix, text_slices
from vendorsnap.sources.tables import read_table

U64 = np.uint64
#: Stands for the hash of the end token.
END = U64(0x14057B7EF767814F)
#: The number of what comes before a text.  Those of tokens are higher; a token that was not in the training texts has zero.
BEGIN = 1
#: Words in the longest n-grams.
ORDER = 3
#: Tokens that a task counts before it passes the counts on.
COUNTED_TOKENS = 1 << 21
#: Entries in one cell of an exchange, which are packed together.
CELL_ROWS = 1 << 14
#: Bytes of text that are scored together: each pass over the model's tables then serves more words.
SCORED_BYTES = 1 << 22


class Discounts(NamedTuple):
    """What is taken from counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    @classmethod
    def fit(cls, n: list[int]) -> Discounts:
        """From the numbers of items counted once, twice, three and four times; 0.5, 1 and 1.5 where these say nothing."""
        if not all(n):
            return cls(0.5, 1.0, 1.5)
        y = n[0] / (n[0] + 2 * n[1])
        raw = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        return cls(*(d if 0 < d < k else k / 2 for k, d in enumerate(raw, 1)))

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self])[np.minimum(counts, 3)]


class Level(NamedTuple):
    """The n-grams of one length."""

    grams: CountTable
    contexts: CountTable
    discounts: Discounts


class NgramModel(NamedTuple):
    """Levels from word pairs up, the words, how many different words precede each, and the numbers that hold for all."""

    levels: list[Level]
    words: SortedTable
    preceded: CountTable
    tokens: int
    vocabulary: int
    word_discounts: Discounts
    kinds: int
    spare: float

    def word_probability(self, preceded: np.ndarray) -> np.ndarray:
        """Probability of words by how many different words precede them, unseen words included."""
        even = 1 / (self.vocabulary + 1)
        if not self.kinds:
            return np.full(len(preceded), even)
        return (preceded - self.word_discounts.of(preceded) + self.spare * even) / self.kinds


def token_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, and where each text starts among them."""
    texts = np.arange(len(words.first) - 1)
    tokens = np.empty(len(words.start) + len(texts), U64)
    tokens[np.arange(len(words.start)) + np.repeat(texts, words.counts())] = words.hashes()
    tokens[words.first[1:] + texts] = END
    return tokens, words.first[:-1] + texts


def token_grams(tokens: np.ndarray, begins: np.ndarray, order: int) -> list[np.ndarray]:
    """For each numbered token the `order` - 1 tokens before it, from the farthest on, and itself."""
    grams = [tokens]
    for _ in range(order - 1):
        before = np.roll(grams[0], 1)
        before[begins] = BEGIN
        grams.insert(0, before)
    return grams


def context_hashes(grams: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the last one, two, and so on up to all of some columns of tokens."""
    found = [mix(grams[-1].astype(U64))]
    for before in grams[-2::-1]:
        found.append(mix(found[-1] * U64(3) + before))
    return found


def gram_keys(context: np.ndarray, tokens: np.ndarray, bits: int) -> np.ndarray:
    """A hash of each n-gram that keeps the leading bits of its context."""
    keep = ~U64((1 << (64 - bits)) - 1)
    return (context & keep) | (mix(context * U64(3) + tokens) >> U64(bits))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sums of their counts, and a row of each."""
    order = np.argsort(keys)
    keys = keys[order]
    begin = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[begin], np.add.reduceat(counts[order], begin) if len(begin) else counts[:0], order[begin]


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers with all their first bytes together, then all second ones, and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: pa.Scalar, rows: int, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data.as_buffer(), rows * size, "zstd"), np.uint8).reshape(size, rows)
    return np.ascontiguousarray(planes.T).view(kind).reshape(rows)


def _bulk(part: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of a part, in ascending order, with up to CELL_ROWS entries of each column; the first column, which ascends, as steps."""
    cuts = np.union1d(np.flatnonzero(part[1:] != part[:-1]) + 1, np.append(np.arange(0, len(part), CELL_ROWS), len(part)))
    spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
    steps = lambda x: np.diff(x, prepend=x.dtype.type(0))
    cells = [[_pack(c[a:b] if i else steps(c[a:b])) for a, b in spans] for i, c in enumerate(columns)]
    numbers = [pa.array([int(part[a]) for a, _ in spans], pa.int32()), pa.array([b - a for a, b in spans], pa.int32())]
    yield pa.RecordBatch.from_arrays([*numbers, *(pa.array(c, pa.binary()) for c in cells)], ["part", "rows", *(f"c{i}" for i in range(len(columns)))])


def _gathered(held: list[pa.RecordBatch], kinds: list[str]) -> tuple[int, list[np.ndarray]]:
    """The columns of a part whose rows `_bulk` made."""
    joined = []
    for i, kind in enumerate(kinds):
        cells = [_unpack(x, n, kind) for b in held for x, n in zip(b.column(2 + i), b.column(1).to_pylist(), strict=True)]
        joined.append(np.concatenate(cells if i else [np.cumsum(c, dtype=kind) for c in cells]))
    return held[0].column(0)[0].as_py(), joined


def _facts(held: list[pa.RecordBatch], top: bool) -> list[list[int]]:
    """What earlier levels tell of their parts; the longest n-grams have none before them."""
    return [] if top else [fact for b in held for row in b.column(b.num_columns - 1).to_pylist() for fact in row]


def _how_many(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _in_texts(batches: Iterator[pa.RecordBatch], flush) -> Iterator[pa.RecordBatch]:
    """What `flush` makes of the token hashes, and the starts of texts among them, of many texts at a time."""
    held, starts, size = [], [], 0
    for batch in batches:
        for _, _, offsets, data in text_slices(batch.column(0)):
            tokens, begins = token_hashes(find_words(offsets, data, lower=True))
            held.append(tokens)
            starts.append(begins + size)
            size += len(tokens)
            if size >= COUNTED_TOKENS:
                yield from flush(np.concatenate(held), np.concatenate(starts))
                held, starts, size = [], [], 0
    if held:
        yield from flush(np.concatenate(held), np.concatenate(starts))


def number_words(texts: DataFrame, bits: int) -> tuple[SortedTable, int]:
    """Occurrences and a number for each distinct token of a text column, and the number of all tokens."""
    folder = new_folder(texts.sparkSession, "words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(tokens: np.ndarray, _) -> Iterator[pa.RecordBatch]:
            words, n = np.unique(tokens, return_counts=True)
            yield from _bulk(words >> U64(64 - bits), [words, n.astype(np.uint32)])

        return _in_texts(batches, flush)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := [b for b in batches if b.num_rows]):
            return
        part, (words, n) = _gathered(held, ["u8", "u4"])
        words, n, _ = _summed(words, n.astype(np.int64))
        # Parts are alike, so a word's rank in its part tells about how frequent it is in all.
        number = np.empty(len(words), np.uint32)
        number[np.argsort(-n, kind="stable")] = (np.arange(1, len(words) + 1) << bits) + part
        sort_part(folder, part, words, {"seen": n, "number": number})
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "words": pa.array([len(words)], pa.int64()), "tokens": pa.array([int(n.sum())], pa.int64())})

    found = (
        texts.mapInArrow(count, "part int, rows int, c0 binary, c1 binary").repartitionById(1 << bits, "part")
        .mapInArrow(write, "part int, words long, tokens long").collect()
    )
    return SortedTable(folder, bits, {"seen": "int64", "number": "uint32"}, {r["part"]: r["words"] for r in found}), sum(r["tokens"] for r in found)


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> NgramModel:
    """Count all texts of `docs`; null and empty texts consist of the end token."""
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark, texts = docs.sparkSession, docs.select(text_col)
    bits, preceded_folder = part_bits(docs), new_folder(spark, "preceded")
    folders = {n: (new_folder(spark, f"grams{n}"), new_folder(spark, f"contexts{n}")) for n in range(2, order + 1)}
    lead = U64(64 - bits)
    words, all_tokens = number_words(texts, bits)

    def send(grams: list[np.ndarray], n: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        """N-grams and their counts by the part of their contexts, in order, which packs well; without counts, equal ones are counted."""
        part = context_hashes(grams[:-1] or grams)[-1] >> lead
        rank = np.lexsort((*grams[::-1], part.astype(np.uint16 if bits <= 16 else np.uint32)))
        part, grams = part[rank], [g[rank] for g in grams]
        if n is None:
            begin = np.flatnonzero(np.concatenate(([True], np.any([g[1:] != g[:-1] for g in grams], axis=0))))
            part, grams, n = part[begin], [g[begin] for g in grams], np.diff(np.append(begin, len(part)))
        else:
            n = n[rank]
        return _bulk(part, [*grams, n.astype(np.uint32)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(tokens: np.ndarray, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
            asked, at = np.unique(tokens, return_inverse=True)
            return send(token_grams(words.find(asked)[1]["number"][at], begins, order))

        return _in_texts(batches, flush)

    def write_level(length: int):
        """Store the n-grams of a length and pass on those one word shorter with the number of different words before them."""

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not (held := [b for b in batches if b.num_rows]):
                return
            part, (*grams, n) = _gathered(held, ["u4"] * (length + 1))
            context = context_hashes(grams[:-1])[-1]
            keys, n, row = _summed(gram_keys(context, grams[-1], bits), n.astype(np.int64))
            context, grams = context[row], [g[row] for g in grams]
            stored = write_counts(folders[length][0], part, bits, keys, [n])
            rank = np.argsort(context)
            context = context[rank]
            begin = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
            sums = [np.add.reduceat(x[rank].astype(np.int64), begin) for x in (n, n == 1, n == 2, n > 2)]
            stored += write_counts(folders[length][1], part, bits, context[begin], sums)
            facts = [[length, part, *stored, *_how_many(n)], *_facts(held, length == order)]
            _, before, row = _summed(context_hashes(grams[1:])[-1], np.ones(len(n), np.int64))
            for batch in send([g[row] for g in grams[1:]], before):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([facts, *([[]] * (batch.num_rows - 1))], pa.list_(pa.list_(pa.int64())))], [*batch.schema.names, "facts"])

        return write

    def write_preceded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := [b for b in batches if b.num_rows]):
            return
        part, (word, kinds) = _gathered(held, ["u4", "u4"])
        keys, kinds, _ = _summed(context_hashes([word])[0], kinds.astype(np.int64))
        facts = [[1, part, *write_counts(preceded_folder, part, bits, keys, [kinds]), 0, 0, 0, *_how_many(kinds), int(kinds.sum())], *_facts(held, False)]
        yield pa.RecordBatch.from_pydict({"facts": pa.array([facts], pa.list_(pa.list_(pa.int64())))})

    sent = lambda n: "part int, rows int, " + ", ".join(f"c{i} binary" for i in range(n + 1))
    rows = texts.mapInArrow(count, sent(order))
    for length in range(order, 1, -1):
        rows = rows.repartitionById(1 << bits, "part").mapInArrow(write_level(length), f"{sent(length - 1)}, facts array<array<long>>")
    found = rows.repartitionById(1 << bits, "part").mapInArrow(write_preceded, "facts array<array<long>>").collect()

    parts: dict[int, dict[int, list[int]]] = {n: {} for n in range(1, order + 1)}
    for length, part, *numbers in (f for r in found for f in r["facts"]):
        parts[length][part] = numbers
    total = lambda length, i: sum(x[i] for x in parts[length].values())
    fit = lambda length: Discounts.fit([total(length, i) for i in (6, 7, 8, 9)])
    table = lambda folder, single, length, i: CountTable(folder, bits, single, {p: f[i:i + 3] for p, f in parts[length].items()})
    levels = [
        Level(table(grams, {"n": 1}, n, 0), table(contexts, {"n": 1, "once": 1, "twice": 0, "more": 0}, n, 3), fit(n))
        for n, (grams, contexts) in folders.items()
    ]
    cut, vocabulary, ones, twos = fit(1), sum(words.rows.values()), total(1, 6), total(1, 7)
    spare = cut.one * ones + cut.two * twos + cut.more * (vocabulary - ones - twos)
    return NgramModel(levels, words, table(preceded_folder, {"kinds": 1}, 1, 0), all_tokens, vocabulary, cut, total(1, 10), spare)


def score(docs: DataFrame, model: NgramModel, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The columns `keep`, and n_tokens, n_known (tokens seen in training), base_score and score of each whole text.

    `score` is the model's log10 probability of the text and its end, `base_score` that of single words with one
    added to each count.  The perplexity is 10 ** (-score / n_tokens).
    """
    given = docs.select(*keep)
    schema = given.schema.add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    whole = docs.select(*keep, F.col(text_col).alias("_text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, offsets, data in text_slices(batch.column(batch.num_columns - 1), SCORED_BYTES):
                tokens, begins = token_hashes(find_words(offsets, data, lower=True))
                word, at = np.unique(tokens, return_inverse=True)
                held = model.words.find(word)[1]
                grams = token_grams(held["number"][at], begins, len(model.levels) + 1)
                chance = model.word_probability(model.preceded.find(context_hashes([held["number"]])[0])["kinds"])[at]
                for level, context in zip(model.levels, context_hashes(grams[:-1]), strict=True):
                    n = level.grams.find(gram_keys(context, grams[-1], level.grams.bits))["n"]
                    cut, after = level.discounts, level.contexts.find(context)
                    spare = cut.one * after["once"] + cut.two * after["twice"] + cut.more * after["more"]
                    chance = np.where(after["n"] > 0, (n - cut.of(n) + spare * chance) / np.maximum(after["n"], 1), chance)
                known = held["seen"][at]
                base = np.log10((known + 1) / (model.tokens + model.vocabulary + 1))
                sums = [np.add.reduceat(x, begins) for x in ((known > 0).astype(np.int64), base, np.log10(chance))]
                lengths = np.diff(np.append(begins, len(tokens)))
                yield pa.RecordBatch.from_arrays([*(c.slice(low, high - low) for c in batch.columns[:-1]), *map(pa.array, (lengths, *sums))], schema.names)

    return whole.mapInArrow(read, schema)


def held_out_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of about six sevenths of them; the others, picked by their ids, are held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    found = score(docs, model, ["doc_id", held_out.alias("held_out")])
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
