"""Stored, incremental and streaming jobs: final tables equal the batch results, restarts and reruns change nothing."""

import math

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_same, rows_of
from vendorsnap.plans import incremental as I
from vendorsnap.plans import reconcile as R
from vendorsnap.plans import snapshot as S
from vendorsnap.sources import extract as X
from vendorsnap.sources.tables import read_table
from vendorsnap.spec import LONG_COLUMNS
from vendorsnap.streaming import deliveries as D
from vendorsnap.streaming import extracts as XS
from vendorsnap.streaming.sources import stream_folder


def brute_latest(rows):
    """Latest row per grain by (delivered_at, batch_id), ties to the greatest row, nulls first."""
    def key(r):
        return (r["delivered_at"], r["batch_id"], *[brute.none_first(r[c]) for c in LONG_COLUMNS if c not in ("delivered_at", "batch_id")])
    best = {}
    for r in rows:
        if r["entityId"] is None:
            continue
        g = (r["cutoff"], r["vendor"], r["entityId"], r["technologyName"])
        if g not in best or key(r) > key(best[g]):
            best[g] = r
    return [tuple(r[c] for c in LONG_COLUMNS) for r in best.values()]


def batches_of(df, groups):
    ids = sorted(r.batch_id for r in df.select("batch_id").distinct().collect())
    size = math.ceil(len(ids) / groups)
    return [ids[i : i + size] for i in range(0, len(ids), size)]


def test_upsert_in_groups_equals_brute_force_and_is_idempotent(spark, odd, scratch):
    long_df = read_table(spark, odd, "tech_stats")
    for chunk in batches_of(long_df, 3):
        I.delivery_upsert(spark, scratch, long_df.where(F.col("batch_id").isin(chunk)))
    result = I.delivery_upsert(spark, scratch, long_df)
    from tests.helpers import norm

    expected = [tuple(norm(x) for x in r) for r in brute_latest(brute.table(odd, "tech_stats"))]
    result_rows = rows_of(result)
    assert_same(result_rows, expected, "upsert")
    # merging an already-applied batch again changes nothing
    I.merge_deliveries(spark, scratch, long_df.where(F.col("batch_id") == F.lit(batches_of(long_df, 3)[0][0])))
    again = I.delivery_upsert(spark, scratch, long_df)
    assert_same(rows_of(again), result_rows, "re-merge")
    rejects = I.rejected_deliveries(spark, scratch, long_df)
    assert_same(rows_of(rejects), rows_of(long_df.where(F.col("entityId").isNull()).select(*LONG_COLUMNS)), "rejects")


def test_a_merge_stopped_before_its_commit_changes_nothing(spark, odd, scratch, monkeypatch):
    long_df = read_table(spark, odd, "tech_stats")
    first, second = batches_of(long_df, 2)
    before = rows_of(I.delivery_upsert(spark, scratch, long_df.where(F.col("batch_id").isin(first))))

    def stop(self, *args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        # The list of current folders is the only table written as a single part.
        patch.setattr(type(long_df), "coalesce", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            I.delivery_upsert(spark, scratch, long_df)
    assert_same(rows_of(I.current_deliveries(spark, scratch, long_df)), before, "after the stop")
    result = I.delivery_upsert(spark, scratch, long_df)
    assert_same(rows_of(result), rows_of(I.latest_per_grain(long_df.where(F.col("entityId").isNotNull()))), "after the rerun")
    assert I.rejected_deliveries(spark, scratch, long_df).count() == long_df.where(F.col("entityId").isNull()).count()


def test_stream_with_restart_equals_upsert(spark, odd, scratch):
    long_df = read_table(spark, odd, "tech_stats")
    landing = f"{scratch}/landing"
    groups = batches_of(long_df, 4)
    for i, chunk in enumerate(groups[:2]):
        long_df.where(F.col("batch_id").isin(chunk)).write.mode("append").parquet(landing)
    def stream():
        return stream_folder(spark, landing, long_df.schema, files_per_trigger=1)

    D.latest_deliveries(spark, stream(), f"{scratch}/store", f"{scratch}/ck")
    for chunk in groups[2:]:
        long_df.where(F.col("batch_id").isin(chunk)).write.mode("append").parquet(landing)
    result = D.latest_deliveries(spark, stream(), f"{scratch}/store", f"{scratch}/ck")
    expected = I.delivery_upsert(spark, f"{scratch}/batch", long_df)
    assert_same(rows_of(result), rows_of(expected), "stream latest")


def test_lateness_stream_restart_counts_each_row_once(spark, odd, scratch):
    long_df = read_table(spark, odd, "tech_stats")
    landing = f"{scratch}/landing"
    groups = batches_of(long_df, 3)
    long_df.where(F.col("batch_id").isin(groups[0])).write.mode("append").parquet(landing)
    D.delivery_lateness(spark, stream_folder(spark, landing, long_df.schema), f"{scratch}/out", f"{scratch}/ck")
    for chunk in groups[1:]:
        long_df.where(F.col("batch_id").isin(chunk)).write.mode("append").parquet(landing)
    result = D.delivery_lateness(spark, stream_folder(spark, landing, long_df.schema), f"{scratch}/out", f"{scratch}/ck")
    expected = D.lateness_counts(long_df)
    assert_same(rows_of(result), rows_of(expected.select(*result.columns)), "lateness")
    total = result.agg(F.sum(F.col("on_time") + F.col("late"))).collect()[0][0]
    assert total == long_df.count()


def test_partition_refresh_in_groups_equals_history(spark, odd, scratch):
    long_df = read_table(spark, odd, "tech_stats")
    runs = read_table(spark, odd, "run_grid")
    for chunk in batches_of(long_df, 3):
        seen = long_df.where(F.col("batch_id") <= max(chunk))
        I.refresh_snapshot_partitions(spark, scratch, seen, runs)
    result = I.refresh_snapshot_partitions(spark, scratch, long_df, runs)
    assert_same(rows_of(result), rows_of(S.wide_snapshot_history(long_df, runs)), "refresh")


def test_late_parts_of_a_batch_are_merged_too(spark, odd, scratch):
    """Half of every batch lands first; both stores must notice the rest, which comes under the same batch ids."""
    long_df, runs = read_table(spark, odd, "tech_stats"), read_table(spark, odd, "run_grid")
    half = long_df.where(F.xxhash64(*LONG_COLUMNS) % 2 == 0)
    for rows in (half, long_df):
        latest = I.delivery_upsert(spark, f"{scratch}/latest", rows)
        wide = I.refresh_snapshot_partitions(spark, f"{scratch}/wide", rows, runs)
        assert_same(rows_of(latest), rows_of(I.latest_per_grain(rows.where("entityId is not null"))), "latest")
        assert_same(rows_of(wide), rows_of(S.wide_snapshot_history(rows, runs)), "wide")
    assert I.rejected_deliveries(spark, f"{scratch}/latest", long_df).count() == long_df.where("entityId is null").count()
    # With nothing new, nothing is pending.
    assert I._pending(spark, f"{scratch}/latest", long_df)[0] == [] == I._pending(spark, f"{scratch}/wide", long_df)[0]


def test_incremental_verdicts_resume_without_repeats(spark, sf0001, scratch):
    long_df, lines, runs = (read_table(spark, sf0001, n) for n in ("tech_stats", "extract_lines", "run_grid"))
    first = runs.where(F.col("cutoff") < F.lit("2022-06-30").cast("date"))
    I.reconcile_history_incremental(spark, scratch, long_df, lines, first, runs_per_part=20)
    result = I.reconcile_history_incremental(spark, scratch, long_df, lines, runs, runs_per_part=50)
    again = I.reconcile_history_incremental(spark, scratch, long_df, lines, runs)
    expected = R.reconcile_history(long_df, lines, runs)
    assert result.count() == runs.count()
    assert_same(rows_of(result), rows_of(expected), "incremental")
    assert_same(rows_of(again), rows_of(expected), "rerun")


def test_extract_stream_in_any_line_order_equals_batch_ingest(spark, odd, scratch):
    lines = read_table(spark, odd, "extract_lines")
    landing = f"{scratch}/landing"
    # the table's own lines, landed in an order made up for the test: pages mixed and data lines
    # often before their header, over several files
    shuffled = lines.withColumn("part", (F.xxhash64("file_name", "line_no") % 5 + 5) % 5)
    parts = sorted(r.part for r in shuffled.select("part").distinct().collect())
    for p in parts[:2]:
        shuffled.where(F.col("part") == p).drop("part").write.mode("append").parquet(landing)
    XS.ingest_stream(spark, stream_folder(spark, landing, lines.schema, 1), f"{scratch}/store", f"{scratch}/ck")
    for p in parts[2:]:
        shuffled.where(F.col("part") == p).drop("part").write.mode("append").parquet(landing)
    result = XS.ingest_stream(spark, stream_folder(spark, landing, lines.schema, 1), f"{scratch}/store", f"{scratch}/ck")
    assert_same(rows_of(result), rows_of(X.ingest(lines)), "stream ingest")


def test_extract_streams_without_results(spark, sf0001, scratch):
    """Pages that hold only a header, a line without a header, and pages outside the grid give no rows; the lines are made up."""
    long_df, runs = read_table(spark, sf0001, "tech_stats"), read_table(spark, sf0001, "run_grid")
    header = "internalId|owner@TechTrendMetaverse"
    lines = [("universe/NONE/20240131/page-1.psv", 0, header), ("universe/NONE/20240229/page-1.psv", 1, "X|Y")]
    spark.createDataFrame(lines, XS._LINES).coalesce(1).write.parquet(f"{scratch}/landing")
    stream = lambda: stream_folder(spark, f"{scratch}/landing", XS._LINES)
    assert XS.ingest_stream(spark, stream(), f"{scratch}/rows", f"{scratch}/ck1").count() == 0
    assert rows_of(XS.waiting_lines(spark, f"{scratch}/rows", 0)) == [lines[1]]
    assert XS.reconcile_stream(spark, stream(), long_df, runs, f"{scratch}/verdicts", f"{scratch}/ck2").count() == 0


def test_extract_stream_verdicts_equal_history(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "extract_lines")
    long_df, runs = read_table(spark, sf0001, "tech_stats"), read_table(spark, sf0001, "run_grid")
    landing = f"{scratch}/landing"
    by_index = lines.withColumn("ix", X.index_of_path("file_name"))
    for ix in sorted(r.ix for r in by_index.select("ix").distinct().collect()):
        by_index.where(F.col("ix") == ix).drop("ix").write.mode("append").parquet(landing)
    result = XS.reconcile_stream(spark, stream_folder(spark, landing, lines.schema, 1), long_df, runs,
                                 f"{scratch}/store", f"{scratch}/ck")
    history = R.reconcile_history(long_df, lines, runs).where("extract_found")
    assert_same(rows_of(result), rows_of(history), "stream verdicts")


def test_snapshot_as_of_matches_brute_force(spark, odd):
    import datetime as dt

    day = dt.date(2023, 6, 30)
    limit = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    rows = [r for r in brute.table(odd, "tech_stats")
            if r["entityId"] is not None and r["cutoff"] <= day and r["delivered_at"] < limit]
    latest_cutoff = {}
    for r in rows:
        k = (r["vendor"], r["entityId"])
        latest_cutoff[k] = max(latest_cutoff.get(k, r["cutoff"]), r["cutoff"])
    current = [r for r in rows if r["cutoff"] == latest_cutoff[(r["vendor"], r["entityId"])]]
    from tests.helpers import norm

    expected = [(norm(day), *[norm(x) for x in r]) for r in brute_latest(current)]
    got = I.snapshot_as_of(read_table(spark, odd, "tech_stats"), day)
    assert_same(rows_of(got), expected, "snapshot_as_of")
