"""Reconciliation checked against a plain-Python reading of the pairing rules, and its laws."""

import pytest
from pyspark.sql import functions as F

from tests import brute
from vendorsnap.plans import reconcile as R
from vendorsnap.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_counts_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r.index_symbol, r.cutoff.isoformat()): r for r in R.reconcile_history(
        read_table(spark, root, "tech_stats"), read_table(spark, root, "extract_lines"), read_table(spark, root, "run_grid")
    ).collect()}
    rows, pages = brute.table(root, "tech_stats"), brute.extract_pages(root)
    grid = brute.table(root, "run_grid")
    assert len(got) == len({(g["index_symbol"], g["cutoff"]) for g in grid})
    for g in grid:
        key = (g["index_symbol"], g["cutoff"].isoformat())
        counts, bad = brute.reconcile_run(root, *key, g["vendor_items"], rows, pages)
        v = got[key]
        for status in R.STATUSES:
            n = sum(x for (vendor, st), x in counts.items() if st == status)
            assert getattr(v, f"n_{status}") == n, (key, status)
        assert v.bad_cells == bad, key


def test_snapshot_counts_per_vendor(spark, sf001):
    got = {(r.vendor, r.status): r.records for r in R.reconcile_snapshot_job(spark, sf001).collect()}
    grid = [g for g in brute.table(sf001, "run_grid") if g["index_symbol"] == "XMV1" and g["cutoff"].isoformat() == "2024-12-31"]
    counts, _ = brute.reconcile_run(sf001, "XMV1", "2024-12-31", grid[0]["vendor_items"])
    vendors = grid[0]["vendor_items"].split(",")
    assert set(got) == {(v, s) for v in vendors for s in R.STATUSES}
    for k, n in got.items():
        assert n == counts.get(k, 0), k


def test_identical_sides_all_match(spark, sf001):
    """Publishing the source's own records gives only matches."""
    rec = R.reconciliation(
        read_table(spark, sf001, "tech_stats"), read_table(spark, sf001, "extract_lines"), read_table(spark, sf001, "run_grid")
    )
    src = rec.source_records
    same = rec._replace(
        published_records=src.select(
            *R.RECORD_KEYS, "name", "code", "world_class",
            F.col("total").cast("string").alias("total_text"), F.col("ratio").cast("string").alias("ratio_text"),
        ).select(*R.RECORD_KEYS, "name", "code", "world_class",
                 F.col("total_text").cast("double").alias("total"), F.col("ratio_text").cast("double").alias("ratio"))
    )
    statuses = {r.status for r in R.pair_records(same).select("status").distinct().collect()}
    assert statuses <= {"match"}


def test_swapping_sides_swaps_one_sided_statuses(spark, sf001):
    rec = R.reconciliation(
        read_table(spark, sf001, "tech_stats"), read_table(spark, sf001, "extract_lines"), read_table(spark, sf001, "run_grid")
    )
    swapped = rec._replace(published_records=rec.source_records, source_records=rec.published_records)
    a = {r.status: r["count"] for r in R.pair_records(rec).groupBy("status").count().collect()}
    b = {r.status: r["count"] for r in R.pair_records(swapped).groupBy("status").count().collect()}
    assert a.get("only_source", 0) == b.get("only_published", 0)
    assert a.get("only_published", 0) == b.get("only_source", 0)
    assert a.get("match", 0) + a.get("mismatch", 0) == b.get("match", 0) + b.get("mismatch", 0)


def test_tolerance_rule(spark):
    rows = [(1.0, 1.000001), (1.0, 1.001), (1.0, float("inf")), (None, None), (None, 0.0),
            (float("inf"), float("inf")), (0.0, 1e-9)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r.eq for r in df.select(R.numbers_equal(F.col("a"), F.col("b"), 1e-5, 1e-8).alias("eq")).collect()]
    assert got == [True, False, False, True, False, True, True]


def test_verdict_lists_runs_without_extract(spark, sf001):
    v = R.reconcile_history_job(spark, sf001)
    missing = v.where(~F.col("extract_found")).collect()
    assert missing and all(not r.passed and r.n_match == 0 for r in missing)
    assert v.count() == read_table(spark, sf001, "run_grid").count()
