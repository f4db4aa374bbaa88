"""Joins between vendor tables and between extract lines and the snapshot, against plain-Python builds."""

import datetime as dt
import itertools
import math

from tests import brute
from tests.helpers import assert_same, norm, rows_of
from vendorsnap.operators import quality
from vendorsnap.plans import snapshot

C = dt.date(2024, 12, 31)


FIRST_ORDER = ("owner", "totalPatents", "environment", "environmentWorldClass", "technologyName",
               "technologyCode", "totalPatentsInTechnology", "worldClassPatentsInTechnology", "specialisation")


def arrival_order(r):
    return (r["delivered_at"], r["batch_id"], *[brute.none_first(r[c]) for c in FIRST_ORDER])


def first_rows(rows):
    order = arrival_order
    best = {}
    for r in rows:
        if r["entityId"] is None:
            continue
        k = (r["cutoff"], r["vendor"], r["entityId"])
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    return best


def test_pivot_first(spark, odd):
    rows = [r for r in brute.table(odd, "tech_stats") if r["cutoff"] == C and r["vendor"] in brute.LISTED]
    best = first_rows(rows)
    entities = sorted({k[2] for k in best})
    expected = []
    for e in entities:
        row = [C, e]
        for v in brute.LISTED:
            r = best.get((C, v, e))
            row += [None] * 4 if r is None else [r[a] for a in brute.ATTRS]
        expected.append(tuple(norm(x) for x in row))
    assert_same(rows_of(quality.pivot_first_job(spark, odd)), expected, "pivot_first")


def vendor_attr_rows(rows, v):
    return {tuple(norm(r[c]) for c in ("entityId", *brute.ATTRS)) for r in rows if r["vendor"] == v}


def run_lines(root, index="XMV1", ymd="20241231"):
    out = []
    for f, (ix, d, header, data) in brute.extract_pages(root).items():
        if ix == index and d == ymd:
            out += [(header, line, fields) for _, line, fields in data]
    return out


def test_stringify_details(spark, odd):
    expected = []
    for r in brute.table(odd, "tech_stats"):
        if r["entityId"] is None:
            continue
        w = r["worldClassPatentsInTechnology"]
        s = r["specialisation"]
        expected.append((r["cutoff"], r["vendor"], r["entityId"], r["technologyName"], r["technologyCode"],
                         None if r["totalPatentsInTechnology"] is None else str(r["totalPatentsInTechnology"]),
                         "" if w is None or math.isnan(w) or math.isinf(w) else str(int(w)), s))
    got = quality.stringify_details_job(spark, odd).collect()
    # the ratio text is open in spelling but must read back as the same double
    back = [(*r[:7], None if r[7] is None else float(r[7])) for r in got]
    assert_same([tuple(norm(x) for x in r) for r in back], [tuple(norm(x) for x in r) for r in expected], "stringify")
