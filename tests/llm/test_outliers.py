"""Text statistics against plain Python, and verdicts on made-up and labelled documents."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vendorsnap.llm.outliers import CORE, CORE_CORRECTION, FEATURES, MAX_DISTANCE, document_quality, judge_documents, text_statistics, well_formed_documents

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update((i, i + 1, i + 2))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_python(spark):
    rng = random.Random(7)
    parts = ["a", "b", "été", "🙂x", "#", "|", "\n", "\n", " ", "\t", " ", "line\n", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(120))) for _ in range(400)] + [None, "", " \n ", "same " * 30_000, "a b c", "a b"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    for r in text_statistics(df, ["doc_id", "text", "words"]).collect():
        assert tuple(r[n] for n in NAMES) == plain_statistics(r.text), repr(r.text)


def made_documents(spark):
    """Made-up prose of two kinds, in which every twentieth document is full of symbols."""
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        length = 4 if i % 2 else 9
        words = ["".join(rng.choices("abcdefgh", k=max(1, round(rng.gauss(length, 2))))) for _ in range(rng.randrange(60, 300))]
        text = " ".join(w + ("$$$" if i % 20 < 1 else "") for w in words)
        rows.append((i, text, "x" if i % 2 else None, rng.choice(["s", "t", None]), "clash"))
    rows += [(2000, None, "x", "s", None), (2001, "", "rare", None, None), (2002, "only one of its kind " + rows[0][1], "rare", "r", None), (None, "short", "x", "s", None)]
    return spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, distance string")


def test_rejects_outliers_only(spark):
    docs = made_documents(spark)
    rejected = {r.doc_id for r in judge_documents(docs).where("not kept").collect()}
    assert rejected == {i for i in range(1200) if i % 20 < 1} | {2000, 2001, None}
    kept = well_formed_documents(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len(rejected)
    assert judge_documents(docs.limit(0)).count() == 0


def plain_distances(rows: np.ndarray) -> np.ndarray:
    """Squared distances by the minimum covariance determinant of one group, with numpy."""
    floor = np.diag([f[3] ** 2 for f in FEATURES.values()])
    at = lambda values, share: np.sort(values, axis=0)[int(np.ceil(share * len(values))) - 1]
    center, cov = at(rows, 0.5), np.diag(((at(rows, 0.75) - at(rows, 0.25)) / 1.349) ** 2) + floor
    measure = lambda: np.einsum("ij,jk,ik->i", rows - center, np.linalg.inv(cov), rows - center)
    before = np.inf
    while True:
        distance = measure()
        core = rows[distance <= at(distance, CORE)]
        center, cov = core.mean(axis=0), np.cov(core.T, bias=True) * CORE_CORRECTION + floor
        size = np.log(np.linalg.det(cov)) / 2
        if size >= before - 1e-3:
            return measure()
        before = size


def test_distances_match_numpy(spark):
    docs = made_documents(spark).where("lang = 'x' and source = 's' and text is not null").withColumn("source", F.lit("s"))
    found = judge_documents(docs).where("not base_failed").orderBy("doc_id").collect()
    shapes = [[(np.log if name == "log_letters" else np.log1p)(max(r[of], name == "log_letters") * times / r.n_words) for name, (_, of, times, _) in FEATURES.items()] for r in found]
    expected = plain_distances(np.array(shapes, float))
    assert len(found) > 100 and np.allclose([r.distance for r in found], expected, rtol=1e-6)
    assert [r.kept for r in found] == [d <= MAX_DISTANCE for d in expected]


def test_labelled_documents(spark, sf001):
    result = document_quality(spark, sf001)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = result.collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = plain_statistics(texts[r.doc_id])
        assert tuple(r[c] for c in NAMES) == n and r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
    labelled = result.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("not base_failed")
    share = {r.quality: r.share for r in labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.98 and share[0] < 0.5


def test_removes_rejected_rows_and_no_others(spark):
    """Rows that share an id, or have none, are judged by their own texts."""
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good, "en", "a"), (1, "too short", "en", "a"), (None, good, "en", "a"), (None, "x", None, None), (2, None, "en", "a")]
    kept = well_formed_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2]], key=str)
