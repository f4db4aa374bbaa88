"""Hard negatives against scoring every pair in plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendorsnap.llm import hard_negatives
from vendorsnap.llm.hard_negatives import choose_primes, exact_scores, mine_hard_negatives, residues

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain(rows: list[tuple], step: int) -> set[tuple]:
    """All hard negatives of the rows whose id is divisible by `step`."""
    rows = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in (r for r in rows if r[0] % step == 0):
        scored = sorted({(-sum(a * b for a, b in zip(vector, v, strict=False)), i, l) for i, l, v in rows if i != anchor})
        for negative_score, positive, _ in [r for r in scored if r[2] == label][:5]:
            score = -negative_score
            fit = [(i, -s) for s, i, l in scored if l != label and 50 * score <= -100 * s <= 95 * score]
            out |= {(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 3000.0])
def test_matches_scoring_every_pair(spark, monkeypatch, size):
    """Many ties, since components have few values; blocks and ranges are small, so that anchors meet several of them."""
    monkeypatch.setattr(hard_negatives, "ROW_RANGE", 90)
    rng = random.Random(5)
    vector = lambda: [float(np.float32(rng.choice([-0.5, 0.0, 0.25, 0.5, 0.7]) * size)) for _ in range(6)]
    rows = [(i, rng.randrange(3), vector()) for i in range(400)]
    odd = [(None, 1, vector()), (401, None, vector()), (402, 1, None), (403, 1, [None] * 6), (404, 1, [math.nan] * 6), (405, 1, [math.inf] * 6), (410, 1, []), (411, 2, vector()[:3]), rows[7], rows[10]]
    df = spark.createDataFrame([(*r, "clash") for r in [*rows, *odd]], SCHEMA).repartition(4)
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain([*rows, *odd], 10)


def test_scores_are_exact_for_large_components():
    rng = np.random.default_rng(6)
    a, b = rng.integers(-(1 << 26), 1 << 26, (7, 64)), rng.integers(-(1 << 26), 1 << 26, (50, 64))
    primes = choose_primes(64, 64 << 52)
    assert (exact_scores(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def test_empty_table_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, 1, [0.5], "x")], SCHEMA)
    assert mine_hard_negatives(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(rows, F.lit(False)).count() == 0
    assert mine_hard_negatives(rows, F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        mine_hard_negatives(spark.createDataFrame([(1, 1, [1e30], "x")], SCHEMA), F.lit(True))
