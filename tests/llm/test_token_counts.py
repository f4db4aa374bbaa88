"""Token counts from cached pieces, compared with encoding each whole text."""

import os
import random

from tokenizers import Tokenizer

from vendorsnap.llm import token_counts
from vendorsnap.llm.token_counts import count_tokens, document_token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)



def test_equals_encoding_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_PIECES", 50)
    rng = random.Random(8)
    parts = [" ", "  ", "   ", "\n", " \n", "\n ", "\t", " ", "　", "a", "été", "don't", "123", "...", "<|endoftext|>", "漢字", "the", "\x1c", "🙂"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(600)] + [None, "", " ", "x" * 5000, "the end\n", "word " * 3000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, n_tokens string").repartition(3)
    tokenizer = Tokenizer.from_file(PATH)
    for r in count_tokens(df, PATH).collect():
        assert r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids), repr(r.text)
    assert count_tokens(df.limit(0), PATH).count() == 0


def test_whole_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(PATH)
    rows = document_token_counts(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 512)
