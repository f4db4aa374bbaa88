"""Token stream files: an exact round trip against encoding each whole text."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from vendorsnap.llm import token_stream
from vendorsnap.llm.token_stream import corpus_token_stream, open_sequences, read_token_stream, write_token_stream

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_stream.TOKENIZER)


def expected(rows):
    """(doc_id, start, n_tokens, checksum) of texts encoded whole, in the order of the stream."""
    tokenizer, at, out = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        out.append((doc_id, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    return out


def test_round_trip(spark):
    rng = random.Random(2)
    parts = ["Word", "été", "ÉTÉ", "don't", "42", "<|endoftext|>", "...", " ", "\n", "́", " ", "漢字", "ΣΑΣ", "İ"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = list(zip(rng.sample(range(-500, 5000), 300), texts, strict=True)) + [(None, "no id"), (5001, None), (5002, ""), (5003, "twice"), (5003, "twice"), (5003, "other")]
    rows.append((7000, "long text " * 60_000))
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, start string").repartition(4)
    stream = write_token_stream(df, PATH, sequence=64)
    got = sorted((tuple(r) for r in read_token_stream(spark, stream).collect()), key=lambda r: r[1])
    assert got == expected(rows)
    tables = [open_sequences(path) for path, _ in stream.files]
    assert all(len(s) == 64 for t in tables for s in t["ids"][:3])
    assert sum(sum(map(sum, t["mask"].to_pylist())) for t in tables) == sum(r[2] for r in got)


def test_empty_table_and_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert read_token_stream(spark, write_token_stream(docs.limit(0), PATH)).count() == 0
    got = sorted((tuple(r) for r in corpus_token_stream(spark, sf0001).collect()), key=lambda r: r[1])
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])
