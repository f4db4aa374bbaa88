"""Corrected pages: values against plain Python, and the check of the written pages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_same, norm, rows_of
from vendorsnap.plans.reconcile import reconcile_history
from vendorsnap.plans.republish import republish_extracts, republished_lines
from vendorsnap.sources import extract as X
from vendorsnap.sources.pages import write_pages
from vendorsnap.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_pages_hold_the_delivered_values_and_pass_the_check(spark, request, scratch, folder):
    root = request.getfixturevalue(folder)
    long_df, lines, runs = (read_table(spark, root, n) for n in ("tech_stats", "extract_lines", "run_grid"))
    got = republish_extracts(spark, scratch, long_df, lines, runs, members_per_page=2)

    grid = {(r["index_symbol"], r["cutoff"]): r["vendor_items"].split(",") for r in brute.table(root, "run_grid")}
    members = {(r.index_symbol, r.cutoff, r.internalId) for r in X.ingest(lines).collect() if (r.index_symbol, r.cutoff) in grid}
    wide = {
        (row[0], row[1], vendor): row[2 + 5 * i:7 + 5 * i]
        for row in brute.wide_snapshot(brute.table(root, "tech_stats"), {c for _, c in grid}) for i, vendor in enumerate(brute.LISTED)
    }
    expected = []
    for index, cutoff, member in members:
        for vendor in grid[index, cutoff]:
            expected.append((index, cutoff, member, vendor, *map(norm, wide.get((cutoff, member, vendor), (None,) * 5))))
    assert_same(rows_of(got), expected, "values")

    pages = republished_lines(spark, scratch)
    sizes = Counter(m[:2] for m in members)
    assert pages.select("file_name").distinct().count() == sum(-(-n // 2) for n in sizes.values())
    checked = reconcile_history(long_df, pages, runs).where("extract_found")
    assert checked.count() == len(sizes)
    assert checked.where("n_mismatch + n_only_source + n_only_published + bad_cells + duplicate_keys + missing_columns > 0").count() == 0
    back = X.ingest(pages).select("index_symbol", "cutoff", "internalId", "vendor", "owner", "totalPatents", "environment", "environmentWorldClass")
    text = got.select(*back.columns[:4], *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in back.columns[4:]])
    assert_same(rows_of(back), rows_of(text), "read back")


def test_fields_with_delimiters_quotes_and_line_breaks(spark, scratch):
    values = ["k|1", 'say "so"', None, "", "two\nlines"]
    rows = spark.createDataFrame([("I", ["internalId", "a", "b", "c", "d"], values)], "index_symbol string, header array<string>, fields array<string>")
    write_pages(rows.withColumn("cutoff", F.to_date(F.lit("2024-12-31"))), scratch)
    bound = X.bind_pages(republished_lines(spark, scratch)).collect()
    assert [r["fields"] for r in bound] == [["k|1", 'say "so"', "", "", "two lines"]]
    assert bound[0]["file_name"].endswith("/universe/I/20241231/page-1.psv")
    with pytest.raises(FileExistsError):
        write_pages(rows.withColumn("cutoff", F.to_date(F.lit("2024-12-31"))), scratch)
