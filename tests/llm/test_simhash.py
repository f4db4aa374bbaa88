"""SimHash groups, compared with all pairs."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from vendorsnap.llm.simhash import document_near_duplicates, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(pairs, nodes):
    """Smallest node reachable from each."""
    root = {n: n for n in nodes}
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def check_groups(rows, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    ids = sorted(prints)
    pairs = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = grouped(pairs, ids)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", want[i]) for i in ids}


def test_equals_all_pairs(spark):
    rng = random.Random(6)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    texts = {}
    for i in rng.sample(range(10_000), 250):
        words = list(base) if rng.random() < 0.7 else [f"v{rng.randrange(90)}" for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(6)):
            if words:
                words[rng.randrange(len(words))] = "Changed"
        texts[i] = " ".join(words)
    texts |= {20_000: None, 20_001: "", 20_002: "One", 20_003: "one two", 20_004: "ONE\ttwo ", 20_005: "É é É"}
    df = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, bits string").repartition(3)
    check_groups(near_duplicates(df).collect(), texts)
    assert near_duplicates(df.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    df = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "x y z")], "doc_id int, text string")
    assert sorted(((r.doc_id, r.component_id) for r in near_duplicates(df).collect()), key=str) == [(5, 5), (5, 5), (None, 5), (None, None)]


def test_rows_without_ids_do_not_join_groups(spark):
    """Made-up texts: two unrelated ones, each with a near copy that has no id."""
    rng = random.Random(4)
    rows = []
    for i in (1, 2):
        words = [f"w{i}x{rng.randrange(900)}" for _ in range(3000)]
        text = " ".join(words)
        near = next(t for k in range(3000) if 0 < (plain_fingerprint(t := " ".join([*words[:k], "changed", *words[k + 1:]])) ^ plain_fingerprint(text)).bit_count() <= 3)
        rows += [(i, text), (None, near)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == [(1, 1), (2, 2), (None, 1), (None, 2)]


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = document_near_duplicates(spark, sf0001)
    check_groups(result.collect(), {r.doc_id: r.text for r in docs.collect()})
    assert result.where(F.col("doc_id") != F.col("component_id")).count() > 0
