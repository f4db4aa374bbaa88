"""Cutting repeated passages, compared with a search through all windows."""

import random
from hashlib import sha256

from vendorsnap.llm.repeats import remove_repeats, repeated_passages

SCHEMA = "doc_id long, text string, n_words string, source string"


def all_windows(rows, window):
    """doc_id to (words, cut words, digest of the rest), by looking at every window."""
    rows = [(1 << 63 if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in rows:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in rows:
        cut = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < i:
                cut.update(range(at, at + window))
        kept = b" ".join(w for at, w in enumerate(words) if at not in cut)
        out.append((None if i == 1 << 63 else i, len(words), len(cut), sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def found(df):
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in df.collect()), key=repr)


def made_texts(seed):
    """Rows made up for the test: passages dealt over texts, runs of one word, copies, odd spaces, nulls."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "été", "the", "x" * 30, "q\x00"]) + str(rng.randrange(60))
    passages = [[word() for _ in range(rng.randrange(8, 90))] for _ in range(12)]
    passages += [["same"] * 70, ["left", "right"] * 40]
    texts = []
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(1, 60))] for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice([" ", "\n", " \t\r\n"]).join(w for p in parts for w in p))
    texts += [None, "", " \n ", texts[0], texts[0], texts[1] + " end"]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_equals_search_through_all_windows(spark):
    for seed, window in ((1, 50), (2, 50), (3, 20)):
        rows = made_texts(seed) + [(None, made_texts(seed)[0][1]), (made_texts(seed)[3])]
        df = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA).repartition(5)
        assert found(remove_repeats(df, window=window)) == all_windows(rows, window)


def test_very_long_text_and_empty_table(spark):
    long = " ".join(str(i % 70_001) for i in range(300_000))
    df = spark.createDataFrame([(2, "head " + long, None, None), (1, long, None, None)], SCHEMA)
    assert {(r.doc_id, r.n_removed) for r in remove_repeats(df).collect()} == {(1, 0), (2, 300_000)}
    assert remove_repeats(df.limit(0)).count() == 0


def test_whole_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    result = repeated_passages(spark, sf0001)
    assert result.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert found(result) == all_windows(rows, 50)
