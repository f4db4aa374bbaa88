"""Companies by shared owners, and inputs cut to the requested runs."""

import datetime as dt

from vendorsnap.plans.delivery_checks import company_groups
from vendorsnap.plans.reconcile import inputs_of_runs
from vendorsnap.sources.tables import read_table


def companies(spark, rows):
    found = company_groups(spark.createDataFrame(rows, "entityId string, owner string")).collect()
    return sorted((r.entityId, r.company_id, r["keys"]) for r in found)


def test_companies_join_through_chains_of_owners(spark):
    rows = [("B", "Acme"), ("C", " ACME "), ("C", "Apex"), ("D", "apex"), ("A", "Apex"), ("E", None), ("F", " "), ("G", ""), ("D ", "Other"), (None, "Acme"), ("B", "Acme")]
    alone = [(k, k, 1) for k in ("D ", "E", "F", "G")]
    assert companies(spark, rows) == sorted([(k, "A", 4) for k in "ABCD"] + alone)


def test_long_chain_and_common_owner(spark):
    chain = [(f"k{i:03d}", f"o{j}") for i in range(60) for j in (i, i + 1)]
    common = [(f"m{i:03d}", "shared") for i in range(200)]
    assert companies(spark, chain + common) == sorted([(k, "k000", 60) for k in {k for k, _ in chain}] + [(k, "m000", 200) for k, _ in common])


def test_no_rows_give_no_companies(spark):
    assert companies(spark, []) == []


def test_requested_runs_reach_the_scans(spark, sf0001):
    runs = spark.createDataFrame([("XMV1", dt.date(2024, 12, 31))], "index_symbol string, cutoff date")
    deliveries, lines = inputs_of_runs(read_table(spark, sf0001, "tech_stats"), read_table(spark, sf0001, "extract_lines"), runs)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (deliveries, lines)]
    assert "EqualTo(cutoff,2024-12-31)" in plans[0] or "In(cutoff, [2024-12-31])" in plans[0]
    assert "StringContains(file_name,universe/XMV1/20241231/)" in plans[1]
    assert lines.count() > 0 and {r.cutoff for r in deliveries.select("cutoff").distinct().collect()} == {dt.date(2024, 12, 31)}
