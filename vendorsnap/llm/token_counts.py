"""Token counts of whole texts, from a table of frequent pre-tokens and a cache in each worker.

Byte-level BPE first cuts a text into pre-tokens and then encodes each by itself, so a
text has as many tokens as its pre-tokens together.  A text is cut before spaces; such
a piece is one pre-token or several whole ones.  Lengths of the most frequent pieces are
broadcast as a table of fixed size.  Other pieces are encoded by the worker that meets
them and remembered there.  Texts in which white space stands such that a cut could fall
inside a pre-token are encoded whole.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vendorsnap.llm.words import SLICE_BYTES
from vendorsnap.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Pieces in the broadcast table, pieces that a task proposes for it, and pieces that a worker remembers.
FREQUENT_PIECES = 1 << 16
PROPOSED_PIECES = 1 << 12
CACHED_PIECES = 1 << 20
#: Stands for "encode the whole text"; larger than any count.
WHOLE = 1 << 48


def pieces(text: str) -> list[str]:
    """Cut a text before its spaces, which are left out; the first piece, which has none, ends in one instead."""
    cut = text.split(" ")
    cut[0] += " "
    return cut


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, tuple[str, ...]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())


def piece_lengths(definition: str, found: list[str]) -> dict[str, int]:
    """Tokens of each piece, or WHOLE where white space before it may belong to the same pre-token."""
    tokenizer, special = _tokenizer(definition)
    texts = [p[:-1] if p.endswith(" ") else f" {p}" for p in found]
    lengths = [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    unclear = lambda p: not p or p != " " and p[0].isspace() or p.startswith(special)
    return {p: WHOLE if unclear(p) else n for p, n in zip(found, lengths, strict=True)}


def _text_groups(column: pa.Array) -> Iterator[list[str]]:
    """Texts in lists of about a megabyte; null is empty."""
    group, size = [], 0
    for value in column:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def frequent_lengths(docs: DataFrame, text_col: str, definition: str) -> dict[str, int]:
    """Lengths of about the most frequent pieces of all texts.

    Each task counts its own pieces, forgetting the rare half whenever it holds too many, and proposes its
    most frequent ones.  Which pieces get in affects speed only.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for group in _text_groups(batch.column(0)):
                for text in group:
                    counts.update(pieces(text))
                if len(counts) > CACHED_PIECES:
                    counts = Counter(dict(counts.most_common(CACHED_PIECES // 2)))
        top = counts.most_common(PROPOSED_PIECES)
        yield pa.RecordBatch.from_pydict({"piece": pa.array([p for p, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    proposed = docs.select(text_col).mapInArrow(propose, "piece string, n long")
    top = proposed.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT_PIECES).collect()
    return piece_lengths(definition, [r["piece"] for r in top if len(r["piece"]) <= 64])


_cached: dict[str, dict[str, int]] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text as the tokenizers library gives it, without added special tokens.

    `tokenizer_path` is a byte-level BPE definition that splits before spaces.  Special strings in a text count
    as their tokens.  Null and empty texts have 0 tokens.  All rows and columns stay (one named `into` is replaced).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((definition, frequent_lengths(docs, text_col, definition)))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        definition, frequent = shared.value
        cache = _cached.setdefault(tokenizer_path, {})
        totals = []
        for group in _text_groups(texts):
            cut = [pieces(text) for text in group]
            if len(cache) > CACHED_PIECES or not cache:
                # Pieces that are common but not in the table are met early, so the oldest ones stay.
                oldest = list(islice(cache.items(), CACHED_PIECES // 4))
                cache.clear()
                cache.update(frequent)
                cache.update(oldest)
            if missing := set().union(*cut).difference(cache):
                # A comma or full stop after an ASCII letter is a pre-token, and a token, of its own.
                ended = [p for p in missing if p[-1:] in (",", ".") and p[-2:-1].isascii() and p[-2:-1].isalpha()]
                missing.difference_update(ended)
                missing.update({p[:-1] for p in ended}.difference(cache))
                cache.update(piece_lengths(definition, list(missing)))
                cache.update([(p, cache[p[:-1]] + 1) for p in ended])
            for text, parts in zip(group, cut, strict=True):
                total = sum(map(cache.__getitem__, parts))
                totals.append(total if total < WHOLE else len(_tokenizer(definition)[0].encode(text, add_special_tokens=False).ids))
        return pa.array(totals, pa.int64())

    return docs.withColumn(into, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more tokens than a context holds."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
