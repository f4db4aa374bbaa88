"""The n-gram model, compared with the same formulas over plain counters, and its held-out accuracy."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vendorsnap.llm.kneser_ney import held_out_scores, score, train


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def discounts(n):
    if not all(n):
        return [0, 0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    raw = [1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
    return [0, *(d if 0 < d < k else k / 2 for k, d in enumerate(raw, 1))]


def plain_scorer(texts, order):
    """text to (tokens, known, base score, model score), with counters in memory."""
    def grams_of(tokens):
        padded = ["<begin>"] * (order - 1) + tokens
        return [tuple(padded[i:i + order]) for i in range(len(tokens))]

    counts, grams = Counter(), {order: Counter()}
    for text in texts:
        counts.update(tokens_of(text))
        grams[order].update(grams_of(tokens_of(text)))
    for n in range(order - 1, 0, -1):
        grams[n] = Counter(g[1:] for g in grams[n + 1])
    many = lambda values: [sum(x == k for x in values) for k in (1, 2, 3, 4)]
    cut, after, size = {n: discounts(many(g.values())) for n, g in grams.items()}, defaultdict(list), len(counts)
    for n, held in grams.items():
        for g, times in held.items():
            after[n, g[:-1]].append(times)

    def chance(g):
        n, lower = len(g), chance(g[1:]) if len(g) > 1 else 1 / (size + 1)
        follow = after[n, g[:-1]]
        return (grams[n][g] - cut[n][min(grams[n][g], 3)] + sum(cut[n][min(k, 3)] for k in follow) * lower) / sum(follow) if follow else lower

    def of(text):
        tokens = tokens_of(text)
        base = sum(math.log10((counts[w] + 1) / (sum(counts.values()) + size + 1)) for w in tokens)
        return len(tokens), sum(w in counts for w in tokens), base, sum(math.log10(chance(g)) for g in grams_of(tokens))

    return of, lambda w: chance((w,)), counts


@pytest.mark.parametrize("order", [2, 3, 4])
def test_equals_plain_counters(spark, order):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["The", "the", "cat", "sat", "été", f"w{int(rng.expovariate(0.1))}"]) for _ in range(n))
    texts = [some(rng.randrange(40)) for _ in range(200)] + [None, "", " \n", "x " * 50_000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, score string").repartition(5)
    learn = [t for i, t in enumerate(texts) if i % 2]
    model = train(df.where("doc_id % 2 = 1"), order=order)
    of, word, counts = plain_scorer(learn, order)
    assert sum(map(word, [*counts, "never seen"])) == pytest.approx(1)
    for r in score(df, model, ["doc_id", "text"]).collect():
        assert (r.n_tokens, r.n_known, r.base_score, r.score) == pytest.approx(of(r.text))


def test_model_takes_few_bytes_for_each_ngram(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.expovariate(0.001))}" for _ in range(1000)) for _ in range(100)]
    model = train(spark.createDataFrame([(t,) for t in texts], "text string"))
    size = sum(f.stat().st_size for level in model.levels for t in level[:2] for f in Path(t.folder.removeprefix("file:")).iterdir())
    padded = [["<begin>"] * 2 + tokens_of(t) for t in texts]
    distinct = sum(len({tuple(p[i - n:i]) for p in padded for i in range(3, len(p) + 1)}) for n in (2, 3))
    assert distinct > 150_000 and size < 12 * distinct


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    assert {(r.n_tokens, r.n_known, r.score) for r in score(df, train(df.limit(0)), ["doc_id"]).collect()} == {(3, 0, 0.0), (1, 0, 0.0)}
    assert score(df.limit(0), train(df), ["doc_id"]).count() == 0


def test_held_out_texts_are_likelier_than_by_single_words(spark, sf0001):
    result = held_out_scores(spark, sf0001)
    rows = result.collect()
    assert {r.doc_id for r in rows if r.held_out} == {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 7 == 2}
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}
    sums = result.groupBy("held_out").agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).collect()
    assert len(sums) == 2 and all(r.model > r.base for r in sums)
