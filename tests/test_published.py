"""Extract and export jobs against plain-Python readings of the same files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_same, norm, rows_of
from vendorsnap.plans import published, reconcile
from vendorsnap.sources import extract
from vendorsnap.sources.tables import read_table

ATTRS5 = ("owner", "totalPatents", "environment", "environmentWorldClass", "technologydetails")


def brute_ingest(root):
    out = []
    for f, (ix, ymd, header, data) in brute.extract_pages(root).items():
        vendors = []
        for h in header:
            if "@" in h and h.split("@", 1)[0] in brute_attrs():
                v = h.split("@", 1)[1]
                if v not in vendors:
                    vendors.append(v)
        c = dt.datetime.strptime(ymd, "%Y%m%d").date()
        for line_no, _, fields in data:
            bound = {}
            for h, x in zip(header, fields):
                bound.setdefault(h, x)
            for v in vendors:
                out.append((f, line_no, ix, c, bound.get("internalId"), v, *[bound.get(f"{a}@{v}") for a in ATTRS5]))
    return out


def brute_attrs():
    return ("environment", "environmentWorldClass", "owner", "technologydetails", "totalPatents")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_csv_module(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = extract.ingest(read_table(spark, root, "extract_lines"))
    assert_same(rows_of(got), [tuple(norm(x) for x in r) for r in brute_ingest(root)], "ingest")


def test_raw_cells_match_csv_module(spark, odd):
    expected = []
    for f, (_, _, header, data) in brute.extract_pages(odd).items():
        for line_no, _, fields in data:
            expected += [(f, line_no, h, x) for h, x in zip(header, fields)]
    assert_same(rows_of(extract.raw_cells(read_table(spark, odd, "extract_lines"))), expected, "raw cells")


def test_schema_drift(spark, sf001):
    grid = brute.table(sf001, "run_grid")
    items = {}
    for g in grid:
        items[g["index_symbol"]] = min(items.get(g["index_symbol"], g["vendor_items"]), g["vendor_items"])
    expected = []
    for f, (ix, ymd, header, _) in brute.extract_pages(sf001).items():
        if ix not in items:
            continue
        want = ["internalId"] + [f"{a}@{v}" for a in brute_attrs() for v in sorted(items[ix].split(","))]
        missing = sorted(set(want) - set(header))
        extra = sorted(set(header) - set(want))
        shared_h = [h for h in dict.fromkeys(header) if h in want]
        shared_w = [h for h in want if h in header]
        reordered = shared_h != shared_w
        if missing or extra or reordered:
            expected.append((f, ix, dt.datetime.strptime(ymd, "%Y%m%d").date(), tuple(missing), tuple(extra), reordered))
    got = published.extract_schema_drift_job(spark, sf001)
    assert_same(rows_of(got), [tuple(norm(x) for x in r) for r in expected], "schema drift")


def test_membership_changes(spark, sf001):
    members = {}
    for f, (ix, ymd, header, data) in brute.extract_pages(sf001).items():
        s = members.setdefault((ix, ymd), set())
        for _, _, fields in data:
            s.add(dict(zip(header, fields)).get("internalId"))
    expected = []
    for ix in {k[0] for k in members}:
        dates = sorted(d for i, d in members if i == ix)
        for prev, cur in zip(dates, dates[1:]):
            a, b = members[(ix, cur)], members[(ix, prev)]
            expected.append((ix, dt.datetime.strptime(cur, "%Y%m%d").date(), dt.datetime.strptime(prev, "%Y%m%d").date(),
                             len(a - b), len(b - a), len(a)))
    assert_same(rows_of(published.membership_changes_job(spark, sf001)), expected, "membership")


def test_key_coverage(spark, sf001):
    rows = brute.table(sf001, "tech_stats")
    have = {(ix, ymd) for ix, ymd, _, _ in brute.extract_pages(sf001).values()}
    ing = brute_ingest(sf001)
    expected = []
    for g in brute.table(sf001, "run_grid"):
        key = (g["index_symbol"], g["cutoff"].strftime("%Y%m%d"))
        if key not in have:
            continue
        for v in g["vendor_items"].split(","):
            pub = {r[4] for r in ing if r[2] == key[0] and r[3] == g["cutoff"] and r[5] == v and ((r[10] or "") != "" or (r[7] or "") != "")}
            src = {r["entityId"] for r in rows if r["cutoff"] == g["cutoff"] and r["vendor"] == v and r["entityId"] is not None}
            expected.append((g["index_symbol"], g["cutoff"], v, len(pub & src), len(pub - src), len(src - pub)))
    assert_same(rows_of(published.key_coverage_job(spark, sf001)), expected, "key coverage")


def test_record_sets_one_run(spark, sf001):
    got = rows_of(reconcile.compare_record_sets_job(spark, sf001))
    # brute force: sets per (entity, vendor) from the same rules as the pairing
    rows = brute.table(sf001, "tech_stats")
    pages = brute.extract_pages(sf001)
    c = dt.date(2024, 12, 31)
    grid = [g for g in brute.table(sf001, "run_grid") if g["index_symbol"] == "XMV1" and g["cutoff"] == c][0]
    vendors = grid["vendor_items"].split(",")
    src_entities = {r["entityId"] for r in rows if r["cutoff"] == c and r["vendor"] in brute.LISTED and r["entityId"] is not None}
    pub, shared = set(), set()
    for ix, ymd, header, data in pages.values():
        if ix != "XMV1" or ymd != "20241231":
            continue
        for _, _, fields in data:
            b = dict(zip(header, fields))
            e = b.get("internalId")
            if e not in src_entities:
                continue
            shared.add(e)
            for v in vendors:
                recs, reason = brute.parse_cell(b.get(f"technologydetails@{v}")) if b.get(f"technologydetails@{v}") is not None else (None, "x")
                for n, cd, t, w, r in recs or []:
                    pub.add((e, v, n, cd, brute.to_numeric(t), w, brute.to_numeric(r)))
    src = set()
    for r in brute.usable(rows, {c}):
        if r["entityId"] in shared and r["vendor"] in vendors:
            n, cd, t, w, ra = brute.typed_detail(r)
            src.add((r["entityId"], r["vendor"], n, cd, float(t) if t is not None else None, "" if w is None else str(w), ra))
    expected = [(e, v, "published_only", n, cd, t, w, r) for (e, v, n, cd, t, w, r) in pub - src]
    expected += [(e, v, "source_only", n, cd, t, w, r) for (e, v, n, cd, t, w, r) in src - pub]
    assert_same(got, [tuple(norm(x) for x in r) for r in expected], "record sets")


def _brute_export_rows(root):
    lines = brute.table(root, "export_lines")
    headers = {r["file_name"]: brute.split_line(r["line"], ",") for r in lines if r["line_no"] == 0}
    missing = {"", "NA", "nan", "NULL", "None", "null", "N/A"}
    out = []
    for r in lines:
        if r["line_no"] == 0:
            continue
        b = dict(zip(headers[r["file_name"]], brute.split_line(r["line"], ",")))
        out.append({k: (None if x in missing else x) for k, x in b.items()})
    return out


def test_stored_ingest_reads_back_like_direct_ingest(spark, odd, scratch):
    stored = published.extract_ingest_job(spark, odd, out=scratch)
    direct = extract.ingest(read_table(spark, odd, "extract_lines"))
    assert stored.columns == direct.columns
    assert_same(rows_of(stored), rows_of(direct), "stored ingest")
    assert spark.read.parquet(f"{scratch}/quarantine").count() == extract.quarantine(read_table(spark, odd, "extract_lines")).count()


def test_scan_published_range(spark, sf001):
    got = published.scan_published_job(spark, sf001, index="XMV1", start="2024-10-01", end="2024-12-31")
    grid = {(g["index_symbol"], g["cutoff"]): g["vendor_items"].split(",") for g in brute.table(sf001, "run_grid")}
    text = {(r["file_name"], r["line_no"]): r["line"] for r in brute.table(sf001, "extract_lines")}
    expected = {}
    for r in brute_ingest(sf001):
        key = (r[2], r[3])
        if r[2] == "XMV1" and dt.date(2024, 10, 1) <= r[3] <= dt.date(2024, 12, 31) and key in grid and r[5] in grid[key]:
            expected[r[2], r[3], text[r[0], r[1]], r[5]] = tuple(norm(x) for x in (r[2], r[3], True, *r[4:]))
    missing = tuple(norm(x) for x in ("XMV1", dt.date(2024, 10, 31), False, *[None] * 7))
    assert_same(rows_of(got), [*expected.values(), missing], "scan_published")


def test_strict_scan_published_names_missing_runs(spark, sf001):
    with pytest.raises(LookupError, match="XMV1/2024-10-31"):
        published.scan_published_job(spark, sf001, index="XMV1", start="2024-10-01", end="2024-12-31", strict=True)


def test_equal_rows_of_different_lines_both_stay(spark):
    """Lines made up for the test: two differ only in a column that no vendor attribute uses."""
    texts = ["internalId|note|owner@V", "X1|a|Me", "X1|b|Me", "X1|a|Me"]
    lines = spark.createDataFrame([("universe/I/20240131/page-0.psv", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    runs = spark.createDataFrame([("I", dt.date(2024, 1, 31), "V")], "index_symbol string, cutoff date, vendor_items string")
    assert published.scan_published(lines, runs, "I", "2024-01-01", "2024-12-31").count() == 2


def test_large_runs_are_dealt_to_several_tasks(spark, odd):
    split = extract.split_lines(read_table(spark, odd, "extract_lines"))
    rows = extract.ingest_bound(extract.bind_split(split).where("well_formed"))
    dealt = published.in_run_buckets(rows, split, bucket_lines=2)
    assert_same(rows_of(dealt), rows_of(rows), "same rows")
    # Adaptive execution would join the tasks of so small a table again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = dealt.withColumn("task", F.spark_partition_id()).groupBy("index_symbol", "cutoff").agg(F.countDistinct("task").alias("n")).agg(F.max("n")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1
