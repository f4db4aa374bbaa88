"""SentencePiece ids and decoded texts against the library on whole texts."""

import os
import random

from sentencepiece import SentencePieceProcessor

from vendorsnap.llm.sentence_pieces import MODEL, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def odd_texts() -> list[str | None]:
    """Texts made up of markers, line feeds, control strings and characters outside the vocabulary."""
    rng = random.Random(3)
    parts = ["Word", "été", "don't", "42", "</s>", "<0x41>", "...", " ", "  ", "\n", "\t", "\x00", "▁", "▁▁", "́", " ", "漢字", "\U0001F9FF", "İ", "\r\n"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(40))) for _ in range(400)]
    return [*texts, None, "", " ", "   ", "\n", "▁", " \n ", "a " * 300_000, "b" * 20_000, "same", "same"]


def test_matches_the_library_on_whole_texts(spark):
    texts, library = odd_texts(), SentencePieceProcessor(model_file=PATH)
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(5)
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in decode(encode(df, PATH), PATH, into="decoded").collect()}
    ids = [[*library.encode(t or ""), library.eos_id()] for t in texts]
    assert got == {i: (x, library.decode(x)) for i, x in enumerate(ids)}


def test_decodes_any_ids(spark):
    """Control, unknown and byte pieces in any place, also bytes that form no character."""
    rng, library = random.Random(4), SentencePieceProcessor(model_file=PATH)
    rows = [[rng.choice([0, 1, 2, 3, 13, 200, 201, 259, 264, 287, 28705, 28708]) for _ in range(rng.randrange(8))] for _ in range(500)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate([*rows, None])], "n int, ids array<int>")
    assert {r["n"]: r["text"] for r in decode(df, PATH).collect()} == {i: library.decode(x) for i, x in enumerate([*rows, []])}


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    assert decode(encode(docs, PATH), PATH).count() == 0
