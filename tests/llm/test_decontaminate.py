"""Benchmark windows in documents, compared with a plain search."""

import random
import re
from hashlib import sha256

from vendorsnap.llm import decontaminate
from vendorsnap.llm.decontaminate import benchmark_overlap, mark_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, window):
    """(words, hit words, items found) by comparing every position with every window."""
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def test_equals_plain_search_and_maps_back(spark, monkeypatch):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["Alpha", "beta,", "ÉTÉ", "x-y", "9", "The"]) for _ in range(n))
    items = [(1, some(25)), (2, some(12)), (2, some(11)), (10, "Short one"), (3, ""), (4, None), (None, some(10)), (5, "... --")]
    texts = [some(30), f"{some(5)} {items[0][1]}!{some(3)}", items[1][1].upper(), "a SHORT\n\none.", "shorts one", "short", "", None, "..."]
    texts += [f"{some(4)} {items[i][1]} {some(4)} {items[j][1]}" for i in (0, 1, 2, 6) for j in (0, 1, 2, 3)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id int, text string, item_id string, n_words string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    for block in (decontaminate.BLOCK_BYTES, 60):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        rows = mark_contaminated(docs, bench).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.found.n_words, r.found.n_hit, r.found["items"]) == plain_search(r.text, items, 10)
            assert sum(len(words_of(r.text[s.start:s.end])) for s in r.found.spans) == r.found.n_hit
    assert mark_contaminated(docs.limit(0), bench).count() == 0
    assert {r.found.n_hit for r in mark_contaminated(docs, bench.limit(0)).collect()} == {0}


def test_whole_table(spark, sf0001):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = benchmark_overlap(spark, sf0001).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows[::7] + [r for r in rows if r.contaminated]:
        n_words, n_hit, found = plain_search(texts[r.doc_id], items, 10)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        assert r.items_sha256 == sha256(",".join(found).encode()).hexdigest()
