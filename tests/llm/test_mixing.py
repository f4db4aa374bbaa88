"""Source mixes: targets against sharing step by step, and what is taken against the targets."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vendorsnap.llm import mixing
from vendorsnap.llm.mixing import mixed_documents, source_mix, source_targets


def shared_step_by_step(sizes, weights=(5, 2, 1), most=3):
    """Share the sum by weight; cut those above their limit and share the excess among the others, until none is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = set(), float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] >= most * sizes[s]]
        if not over:
            return {s: float(most * sizes[s]) for s in full} | share
        full.update(over)
        left -= sum(most * sizes[s] for s in over)


def test_targets(spark):
    rng = random.Random(5)
    for n in (1, 2, 3, 8, 40):
        sizes = {f"s{i}é" if i % 3 else f"S{i}": int(rng.expovariate(1e-3) ** 1.5) for i in range(n)} | ({None: 70, "": 0} if n > 2 else {})
        df = spark.createDataFrame([(s, v, 1) for s, v in sizes.items()], "source string, source_size long, docs long")
        got = {r.source: r.target for r in source_targets(df).collect()}
        assert got == pytest.approx(shared_step_by_step(sizes))


def made_documents(spark, n=3000):
    rng = random.Random(9)
    source = lambda: rng.choice(["big"] * 6 + ["mid", "mid", "small", None])
    rows = [(i, "word " * int(rng.expovariate(0.02)) + rng.choice(["", "###"]), source(), "clash") for i in range(n)]
    rows += [(n, None, "big", None), (n + 1, "", None, None), (n + 2, None, "empty", None)]
    return spark.createDataFrame(rows, "doc_id int, text string, source string, size string").repartition(5)


def test_takes_what_targets_ask_for(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_DOCS", 50)
    docs = made_documents(spark)
    sized = mixing.sized_documents(docs)
    plan = {r.source: r for r in mixing.plan_mix(sized).collect()}
    first, again = (Counter(r.doc_id for r in mixed_documents(d).collect()) for d in (docs, docs.repartition(2)))
    assert first == again
    taken, rows = defaultdict(int), docs.collect()
    epochs = {s: p.epochs for s, p in plan.items()}
    for r in rows:
        size = len(re.findall(r"\S+", r.text or ""))
        taken[r.source] += size * first[r.doc_id]
        if size:
            assert epochs[r.source] <= first[r.doc_id] <= min(3, epochs[r.source] + 1)
    for s, p in plan.items():
        assert taken[s] == pytest.approx(p.target, abs=300)
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("range_docs", [3, 50, 100_000])
def test_takes_the_first_documents_in_order_of_their_keys(spark, monkeypatch, range_docs):
    monkeypatch.setattr(mixing, "RANGE_DOCS", range_docs)
    docs = made_documents(spark, 700)
    rows = mixing.sized_documents(docs).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
    expected = Counter()
    for source, target in shared_step_by_step(sizes).items():
        epochs, rest = divmod(target, sizes[source]) if sizes[source] else (0, 0)
        total = 0
        for r in sorted((r for r in rows if r.source == source), key=lambda r: r.key):
            expected[r.doc_id] = int(epochs) + (rest > 0 and total + r.size / 2 <= rest)
            total += r.size
    assert Counter(r.doc_id for r in mixed_documents(docs).collect()) == +expected


def test_quality_falls_with_markup_and_repeated_lines(spark):
    texts = ["a b\nc d", "a b\na b", "a b\na b\na b", "a #\nc d", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    weight = [r.w for r in df.select("i", mixing.text_quality(F.col("text"), mixing.word_count(F.col("text"))).alias("w")).orderBy("i").collect()]
    assert weight[0] == weight[4] == weight[5] == 1 and 1 > weight[1] > weight[2] > 0 and 1 > weight[3] > 0


def test_clean_text_is_taken_sooner(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a b c").otherwise("a ## b|| c$$").alias("text"), F.when(F.col("id") % 10 < 6, "a").otherwise("b").alias("source"))
    shares = {r.text: r["count"] for r in mixed_documents(docs.where("source = 'b'").unionByName(docs.where("source = 'a'"))).where("source = 'b'").groupBy("text").count().collect()}
    assert shares["a b c"] > 1.5 * shares["a ## b|| c$$"]


def test_whole_table(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = source_mix(spark, sf001).collect()
    assert len(rows) == len(docs)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or "")) and r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    assert targets == pytest.approx(shared_step_by_step(sizes))
    assert taken == pytest.approx(targets, rel=0.15)
