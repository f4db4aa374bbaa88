"""Reports over all runs and their parts, each value against plain Python on the table with odd rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_same, norm, rows_of
from vendorsnap.operators import quality
from vendorsnap.plans import published, reconcile, snapshot
from vendorsnap.sources.jdbc import range_predicates

COMPARED = ("technologyCode", "totalPatentsInTechnology", "worldClassPatentsInTechnology", "specialisation")


def ordered(records):
    return sorted(records, key=lambda r: tuple(map(brute.none_first, r)))


@pytest.fixture(scope="module")
def runs(odd):
    """For each run with an extract: its vendors, shared entities, records of both sides by (entity, vendor, name), and bad cells."""
    rows, lines, out = defaultdict(list), defaultdict(set), {}
    for r in brute.usable(brute.table(odd, "tech_stats")):
        rows[r["cutoff"]].append(r)
    for index, day, header, data in brute.extract_pages(odd).values():
        run = index, dt.datetime.strptime(day, "%Y%m%d").date()
        lines[run].update((tuple(header), line, tuple(fields)) for _, line, fields in data)
    for r in brute.table(odd, "run_grid"):
        run, vendors = (r["index_symbol"], r["cutoff"]), r["vendor_items"].split(",")
        if run not in lines:
            continue
        members = [({h: fields[header.index(h)] for h in header}, header) for header, _, fields in lines[run]]
        shared = {m.get("internalId") for m, _ in members} & {x["entityId"] for x in rows[run[1]]}
        theirs, ours, bad = defaultdict(list), defaultdict(list), []
        for member, header in members:
            key = member.get("internalId")
            for vendor in vendors if key in shared else ():
                if any(h.endswith(f"@{vendor}") for h in header):
                    cell = member.get(f"technologydetails@{vendor}")
                    records = None if cell is None else brute.parse_cell(cell)[0]
                    if records is None:
                        bad.append((key, vendor))
                    for name, code, total, world_class, ratio in records or ():
                        theirs[key, vendor, name].append((code, brute.to_numeric(total), world_class, brute.to_numeric(ratio)))
        for x in rows[run[1]]:
            if x["entityId"] in shared and x["vendor"] in vendors:
                name, code, total, world_class, ratio = brute.typed_detail(x)
                ours[x["entityId"], x["vendor"], name].append((code, None if total is None else float(total), "" if world_class is None else str(world_class), ratio))
        out[run] = vendors, shared, theirs, ours, bad
    return out


@pytest.fixture(scope="module")
def pairs(runs):
    """Every paired or one-sided record as (run, entity, vendor, name, occurrence, published, delivered)."""
    out = []
    for run, (_, _, theirs, ours, _) in runs.items():
        for key in {*theirs, *ours}:
            p, s = ordered(theirs.get(key, [])), ordered(ours.get(key, []))
            out += [(run, *key, i + 1, p[i] if i < len(p) else None, s[i] if i < len(s) else None) for i in range(max(len(p), len(s)))]
    return out


def status_of(p, s) -> tuple[str, list[str]]:
    if p is None or s is None:
        return "only_source" if p is None else "only_published", []
    same = (p[0] == s[0], brute.close(p[1], s[1]), p[2] == s[2], brute.close(p[3], s[3]))
    unequal = sorted(name for name, equal in zip(COMPARED, same, strict=True) if not equal)
    return "mismatch" if unequal else "match", unequal


def test_reconcile_findings(spark, odd, runs, pairs):
    expected = []
    for run, key, vendor, name, occurrence, p, s in pairs:
        status, fields = status_of(p, s)
        expected.append((*run, key, vendor, name, occurrence, status, tuple(fields)))
    expected += [(*run, key, vendor, None, None, "bad_cell", ()) for run, (*_, bad) in runs.items() for key, vendor in bad]
    assert {"mismatch", "bad_cell"} <= {r[6] for r in expected}
    assert_same(rows_of(reconcile.reconcile_findings_job(spark, odd)), [tuple(map(norm, r)) for r in expected], "findings")


def test_mismatch_trend(spark, odd, runs, pairs):
    counts, failing, last, expected = Counter(), Counter(), {}, []
    for run, _, vendor, *_, p, s in pairs:
        counts[run, vendor] += 1
        failing[run, vendor] += status_of(p, s)[0] != "match"
    for run in sorted(runs):
        for vendor in runs[run][0]:
            n, wrong = counts[run, vendor], failing[run, vendor]
            share, before = wrong / n if n else None, last.get((run[0], vendor))
            expected.append((run[0], vendor, run[1], n, wrong, share, before, None if None in (share, before) else share - before))
            last[run[0], vendor] = share
    assert_same(rows_of(reconcile.mismatch_trend_job(spark, odd)), [tuple(map(norm, r)) for r in expected], "trend")


def test_entity_fingerprint_diff(spark, odd, runs):
    expected = []
    for run, (vendors, shared, theirs, ours, _) in runs.items():
        sets = [defaultdict(set), defaultdict(set)]
        for side, records in zip(sets, (theirs, ours), strict=True):
            for (key, vendor, name), values in records.items():
                side[key, vendor].update((name, *v) for v in values)
        expected += [(*run, vendor, len(shared), sum(sets[0][key, vendor] != sets[1][key, vendor] for key in shared)) for vendor in vendors]
    assert_same(rows_of(reconcile.entity_fingerprint_diff_job(spark, odd)), expected, "fingerprints")


def test_ratio_drift_quantiles(spark, odd, pairs):
    gaps = defaultdict(list)
    for _, _, vendor, *_, p, s in pairs:
        if p and s and None not in (p[3], s[3]) and math.isfinite(p[3]) and math.isfinite(s[3]) and (p[3] or s[3]):
            gaps[vendor].append(abs(p[3] - s[3]) / max(abs(p[3]), abs(s[3])))
    found = reconcile.approx_ratio_drift_quantiles_job(spark, odd).collect()
    assert {(r["vendor"], r["q"]) for r in found} == {(v, q) for v in gaps for q in (0.5, 0.9, 0.99)}
    for r in found:
        values = sorted(gaps[r["vendor"]])
        at = lambda q: values[min(max(math.ceil(q * len(values)) - 1, 0), len(values) - 1)]
        assert r["pairs"] == len(values) and at(r["q"] - 0.01) <= r["value"] <= at(r["q"] + 0.01)


def test_duplicate_key_report(spark, odd):
    published_lines, rows = defaultdict(list), defaultdict(list)
    for index, day, header, data in brute.extract_pages(odd).values():
        for _, line, fields in data:
            published_lines[f"{index}/{day[:4]}-{day[4:6]}-{day[6:]}", fields[header.index("internalId")]].append(line)
    for r in brute.table(odd, "tech_stats"):
        if r["entityId"] is not None:
            rows[r["cutoff"], r["vendor"], r["technologyName"], r["entityId"]].append(brute.row_key(r))
    expected = [("published", *key, len(x), len(set(x))) for key, x in published_lines.items() if len(x) > 1]
    expected += [("source", f"{c}/{v}/{t or ''}", e, len(x), len(set(x))) for (c, v, t, e), x in rows.items() if len(x) > 1]
    assert_same(rows_of(published.duplicate_key_report_job(spark, odd)), expected, "duplicates")


def test_parse_errors_and_exploded_records(spark, odd):
    errors, records = [], []
    for name, (index, day, header, data) in brute.extract_pages(odd).items():
        run = index, norm(dt.datetime.strptime(day, "%Y%m%d").date())
        for number, _, fields in data:
            for column, cell in zip(header, fields, strict=True):
                if column.startswith("technologydetails@") and cell.strip():
                    place, key = column.partition("@")[2], fields[header.index("internalId")]
                    found, reason = brute.parse_cell(cell)
                    if found is None:
                        errors.append((name, number, place, key, reason, cell))
                    records += [(*run, key, place, *map(norm, r)) for r in found or ()]
    assert errors and records
    assert_same(rows_of(published.detail_parse_errors_job(spark, odd)), errors, "parse errors")
    assert_same(rows_of(published.explode_records_job(spark, odd)), records, "records")


def test_approx_entity_coverage(spark, odd):
    entities, rows = defaultdict(set), Counter()
    for r in brute.table(odd, "tech_stats"):
        rows[r["cutoff"], r["vendor"]] += 1
        entities[r["cutoff"], r["vendor"]] |= {r["entityId"]} - {None}
    found = {(r["cutoff"], r["vendor"]): r for r in quality.approx_entity_coverage_job(spark, odd).collect()}
    assert {key: r["rows"] for key, r in found.items()} == rows
    assert all(abs(r["entities"] - len(entities[key])) <= max(2, 0.05 * len(entities[key])) for key, r in found.items())


def test_rename_key(spark, odd):
    cutoff = dt.date(2024, 12, 31)
    found = snapshot.rename_key_job(spark, odd)
    assert found.columns[:2] == ["cutoff", "internalId"]
    assert_same(rows_of(found), [tuple(map(norm, r)) for r in brute.wide_snapshot(brute.table(odd, "tech_stats"), {cutoff})], "renamed")


@pytest.mark.parametrize("bounds", [(3, 40, 7), (0, 0, 3), (5, 6, 1)])
def test_ranges_of_a_parallel_read_hold_every_value_once(spark, bounds):
    values = spark.createDataFrame([(x,) for x in (None, -5, *range(60), 10**9)], "x long")
    hits = sum((F.coalesce(F.expr(p).cast("int"), F.lit(0)) for p in range_predicates("x", *bounds)), F.lit(0))
    assert values.where(hits != 1).count() == 0
