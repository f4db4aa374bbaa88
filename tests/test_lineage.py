"""Batch lineage of published records against plain Python, and the bands that its join uses."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_same, rows_of
from vendorsnap.plans.lineage import band_of, bands_near, batch_lineage
from vendorsnap.sources.tables import read_table


def plain_lineage(root: str) -> Counter:
    """Compare every published record with every delivered row of its entity."""
    rows, lines = {}, {}
    for r in brute.table(root, "tech_stats"):
        rows.setdefault((r["cutoff"], r["vendor"], r["entityId"]), []).append(r)
    for index, day, header, data in brute.extract_pages(root).values():
        run = index, dt.datetime.strptime(day, "%Y%m%d").date()
        lines.setdefault(run, set()).update((tuple(header), line, tuple(fields)) for _, line, fields in data)
    out = Counter()
    for run in brute.table(root, "run_grid"):
        for header, _, fields in lines.get((run["index_symbol"], run["cutoff"]), ()):
            bound = {h: fields[header.index(h)] for h in header}
            for vendor in run["vendor_items"].split(","):
                for name, code, total, world_class, ratio in brute.parse_cell(bound.get(f"technologydetails@{vendor}"))[0] or []:
                    fitting = []
                    for r in rows.get((run["cutoff"], vendor, bound.get("internalId")), ()) if bound.get("internalId") is not None else ():
                        theirs = brute.typed_detail(r)
                        texts = (theirs[0], theirs[1], "" if theirs[3] is None else str(theirs[3])) == (name or "", code or "", world_class or "")
                        if texts and brute.close(brute.to_numeric(total), theirs[2]) and brute.close(brute.to_numeric(ratio), theirs[4]):
                            fitting.append((r["delivered_at"], r["batch_id"]))
                    out[run["index_symbol"], run["cutoff"], vendor, min(fitting)[1] if fitting else None] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_each_record_counts_for_the_first_batch_that_fits(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = batch_lineage(*(read_table(spark, root, n) for n in ("tech_stats", "extract_lines", "run_grid")))
    expected = spark.createDataFrame([(*k, n) for k, n in plain_lineage(root).items()], got.schema)
    assert_same(rows_of(got), rows_of(expected), "lineage")


def test_numbers_within_tolerance_share_a_band(spark):
    rng = random.Random(8)
    pairs = [(0.0, 0.0), (0.0, 1e-8), (-5e-9, 5e-9), (math.inf, math.inf), (-math.inf, -math.inf), (None, None), (1e300, 1e300 * (1 + 9e-6))]
    for _ in range(3000):
        a = rng.choice([-1, 1]) * 10 ** rng.uniform(-10, 8)
        pairs.append((a, a + rng.uniform(-1, 1) * max(1e-5 * abs(a), 1e-8)))
    assert all(brute.close(a, b) for a, b in pairs)
    df = spark.createDataFrame(pairs, "a double, b double")
    near = bands_near(F.col("b"), 1e-5, 1e-8)
    assert df.where(~F.array_contains(near, band_of(F.col("a"), 1e-5, 1e-8))).count() == 0
    assert df.where(F.size(near) > 2).count() == 0
