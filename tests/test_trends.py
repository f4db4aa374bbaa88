"""Index exposure against plain Python, and made-up series for spikes, growth and contradicting vendors."""

import datetime as dt
from collections import defaultdict

import pytest

from tests import brute
from tests.helpers import assert_same, rows_of
from vendorsnap.plans import trends
from vendorsnap.spec import LISTED_VENDORS, LONG_SCHEMA

A, B, C = LISTED_VENDORS


def deliveries(spark, rows):
    """Long rows from dicts, with defaults for the columns that do not matter."""
    base = {"vendor": A, "entityId": "X1", "technologyName": "t", "batch_id": 1, "delivered_at": dt.datetime(2025, 1, 1)}
    return spark.createDataFrame([tuple((base | r).get(f.name) for f in LONG_SCHEMA) for r in rows], LONG_SCHEMA)


def month_ends(n):
    return [dt.date(2021 + i // 12, i % 12 + 1, 28) for i in range(n)]


def quotient(a, b):
    return a / b if a is not None and b else None


def plain_exposure(root):
    latest = {}
    for r in brute.table(root, "tech_stats"):
        if r["entityId"] is not None:
            key = r["cutoff"], r["vendor"], r["entityId"], r["technologyName"]
            order = r["delivered_at"], r["batch_id"], *(brute.none_first(r[f.name]) for f in LONG_SCHEMA if f.name not in ("delivered_at", "batch_id"))
            if key not in latest or order > latest[key][0]:
                latest[key] = order, r["totalPatentsInTechnology"] or 0
    universe, members = defaultdict(list), defaultdict(set)
    for (cutoff, vendor, entity, technology), (_, patents) in latest.items():
        universe[cutoff, vendor].append((entity, technology, patents))
    for index, day, header, data in brute.extract_pages(root).values():
        if "internalId" in header and any("@" in h for h in header):
            members[index, dt.datetime.strptime(day, "%Y%m%d").date()] |= {fields[header.index("internalId")] for _, _, fields in data}
    out = []
    for run in brute.table(root, "run_grid"):
        chosen = members[run["index_symbol"], run["cutoff"]]
        for vendor in set(run["vendor_items"].split(",")):
            every, mine = defaultdict(int), defaultdict(list)
            for entity, technology, patents in universe[run["cutoff"], vendor]:
                every[technology] += patents
                if entity in chosen:
                    mine[technology].append(patents)
            total, all_total = sum(map(sum, mine.values())), sum(every.values())
            for technology, patents in mine.items():
                share, of_all = quotient(sum(patents), total), quotient(every[technology], all_total)
                out.append((run["index_symbol"], run["cutoff"], vendor, technology, len(patents), sum(patents), every[technology], share, of_all, quotient(share, of_all)))
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_exposure_as_in_plain_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = plain_exposure(root)
    assert expected
    rounded = [tuple(round(x, 9) if isinstance(x, float) else ("~null",) if x is None else x for x in r) for r in expected]
    assert_same(rows_of(trends.index_exposure_job(spark, root)), rounded, "index_exposure")


def test_spikes_need_both_neighbours(spark):
    counts = [30, 10, 16, 10, 15, 10, 4, 10, None, 30, 9, 90]
    rows = [{"cutoff": c, "totalPatentsInTechnology": n} for c, n in zip(month_ends(len(counts)), counts, strict=True)]
    replaced = {"cutoff": month_ends(3)[1], "totalPatentsInTechnology": 500, "delivered_at": dt.datetime(2024, 1, 1)}
    found = trends.count_spikes(deliveries(spark, [*rows, *rows, replaced, {"cutoff": dt.date(2021, 1, 28), "technologyName": None, "totalPatentsInTechnology": 900}]))
    assert sorted((r.cutoff.month, r.previous_patents, r.patents, r.next_patents) for r in found.collect()) == [(2, 30, 10, 16), (3, 10, 16, 10), (7, 10, 4, 10), (10, 10, 30, 9), (11, 30, 9, 90)]
    with pytest.raises(ValueError):
        trends.count_spikes(deliveries(spark, rows), 0.5)


def test_growth_over_the_same_month_of_the_year_before(spark):
    cutoffs = [dt.date(2021, 3, 15), dt.date(2021, 3, 31), dt.date(2022, 3, 31), dt.date(2022, 4, 29), dt.date(2023, 3, 31)]
    rows = [{"cutoff": c, "technologyName": None, "totalPatentsInTechnology": n, "worldClassPatentsInTechnology": float("nan")} for c, n in zip(cutoffs, [7, 4, 6, 5, None], strict=True)]
    runs = spark.createDataFrame([("I", c, A) for c in cutoffs], "index_symbol string, cutoff date, vendor_items string")
    found = {r.cutoff: (r.entities, r.patents, r.world_class, r.patents_year_before, r.growth) for r in trends.technology_trend(deliveries(spark, rows), runs).collect()}
    assert [found[c] for c in cutoffs] == [(1, 7, None, None, None), (1, 4, None, None, None), (1, 6, None, 4, 1.5), (1, 5, None, None, None), (1, None, None, 6, None)]


def test_only_different_values_contradict(spark):
    given = {"same": ("Acme ", "ACME", None), "blank": ("Acme", " ", ""), "other": ("Acme", " acme", "Apex ")}
    rows = [{"cutoff": dt.date(2021, 1, 29), "entityId": e, "vendor": v, "owner": o, "totalPatents": 5} for e, owners in given.items() for v, o in zip((A, B, C), owners, strict=True)]
    rows += [{"cutoff": dt.date(2021, 1, 29), "entityId": "total", "vendor": v, "totalPatents": n} for v, n in ((C, 9), (A, 10), (B, None))]
    found = {(r.entityId, r.attribute): (r.variants, [tuple(x) for x in r.vendor_values]) for r in trends.vendor_disagreements(deliveries(spark, rows)).collect()}
    assert found == {("other", "owner"): (2, [(A, "Acme"), (B, " acme"), (C, "Apex ")]), ("total", "totalPatents"): (2, [(A, "10"), (C, "9")])}


def test_no_rows(spark):
    none, runs = deliveries(spark, []), spark.createDataFrame([], "index_symbol string, cutoff date, vendor_items string")
    lines = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    found = [trends.count_spikes(none), trends.technology_trend(none, runs), trends.index_exposure(none, lines, runs), trends.vendor_disagreements(none)]
    assert [df.count() for df in found] == [0] * 4
