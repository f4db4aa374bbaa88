"""Candidates for unknown published keys, on a small extract and deliveries made up for the test."""

import datetime as dt

from vendorsnap.plans.key_candidates import unmatched_key_candidates


def test_candidates_agree_on_owner_and_total(spark):
    day, page = dt.date(2024, 1, 31), "in/universe/I/20240131/1.psv"
    lines = ["internalId|owner@V|totalPatents@V|owner@W|totalPatents@W", "known|Acme|5||", "lost| ACME |5.0|acme|7", "none|Nobody|1||", "blank||5||"]
    extract = spark.createDataFrame([(page, i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    rows = [("V", "known", "Acme", 5), ("V", "a", "Acme", 5), ("V", "a", "Acme", 5), ("W", "a", "Acme", 7), ("W", "b", "acme", 7), ("V", "c", "Acme", 6), ("V", "d", "", 5), ("X", "e", "Acme", 5), ("V", None, "Acme", 5)]
    delivered = spark.createDataFrame([(day, *r) for r in rows], "cutoff date, vendor string, entityId string, owner string, totalPatents bigint")
    runs = spark.createDataFrame([("I", day, "V,W")], "index_symbol string, cutoff date, vendor_items string")
    found = unmatched_key_candidates(extract, delivered, runs).collect()
    assert sorted((r.internalId, r.entityId or "", r.vendors) for r in found) == [("blank", "", 0), ("lost", "a", 2), ("lost", "b", 1), ("none", "", 0)]
