"""Refreshing stale verdicts against recomputing all of them, and counts of what landed against plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_same, norm, rows_of
from vendorsnap.plans import stale_verdicts as SV
from vendorsnap.plans.reconcile import VERDICT_COLUMNS, reconcile_history
from vendorsnap.sources import extract as X
from vendorsnap.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_only_stale_verdicts_are_replaced(spark, request, scratch, folder):
    root, since = request.getfixturevalue(folder), SV.DEFAULT_SINCE
    long_df, lines, runs = (read_table(spark, root, n) for n in ("tech_stats", "extract_lines", "run_grid"))
    got = {(r["index_symbol"], r["cutoff"]): r for r in SV.refresh_stale_verdicts_job(spark, root, store=scratch).collect()}

    members, pages = {}, {}
    for r in X.ingest(lines).select("index_symbol", "cutoff", "internalId").distinct().collect():
        members.setdefault((r["index_symbol"], r["cutoff"]), set()).add(r["internalId"])
    for name in {r["file_name"] for r in brute.table(root, "extract_lines")}:
        index, day = brute.PATH.search(name).groups()
        cutoff = dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone.utc)
        pages[index, cutoff.date()] = pages.get((index, cutoff.date()), 0) + (cutoff + dt.timedelta(days=SV.PAGE_DAYS) >= since)
    late = [r for r in brute.usable(brute.table(root, "tech_stats")) if r["delivered_at"] >= since]
    earlier = runs.where(F.col("cutoff") < F.lit(since.date()))
    expected = {}
    for r in earlier.collect():
        run = r["index_symbol"], r["cutoff"]
        counts = sum(x["cutoff"] == run[1] and x["entityId"] in members.get(run, ()) for x in late), pages.get(run, 0)
        if any(counts):
            expected[run] = counts
    assert {run: (r["new_rows"], r["new_pages"]) for run, r in got.items()} == expected and expected

    old = {r[:2]: r for r in rows_of(reconcile_history(*SV.landed_before(long_df, lines, since), earlier))}
    new = {r[:2]: r for r in rows_of(reconcile_history(long_df, lines, earlier))}
    changed = {run: sorted(c for c, a, b in zip(VERDICT_COLUMNS, old[run], new[run], strict=True) if a != b) for run in old}
    assert {run: names for run, names in changed.items() if names} == {tuple(map(norm, run)): r["changed"] for run, r in got.items() if r["changed"]}
    assert_same(rows_of(SV.stored_verdicts(spark, scratch).select(*VERDICT_COLUMNS)), list(new.values()), "stored")
    assert SV.refresh_stale_verdicts(spark, scratch, long_df, lines, earlier).count() == 0
