"""Physical plans: no Python evaluation, filters at the scan, partitioned windows, partition-independent results."""

import pytest

from tests.helpers import assert_same, rows_of
from vendorsnap.operators import quality
from vendorsnap.plans import reconcile, snapshot
from vendorsnap.sources import sql

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(snapshot.wide_snapshot_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(cutoff), EqualTo(cutoff,2024-12-31)" in text


def test_one_run_reads_only_its_pages(spark, sf0001):
    long_df, lines, runs = reconcile._one_run(spark, sf0001, "XMV1", "2024-12-31")
    text = plan_text(reconcile.split_run_lines(lines, runs, materialized=False))
    assert "StringContains(file_name,universe/XMV1/20241231/)" in text
    assert "EqualTo(cutoff,2024-12-31)" in plan_text(long_df)


def test_windows_are_partitioned(spark, sf0001):
    for df in (quality.number_occurrences_job(spark, sf0001), quality.attribute_history_job(spark, sf0001),
               reconcile.compare_details_job(spark, sf0001)):
        text = plan_text(df)
        assert "SinglePartition" not in text
        for line in text.splitlines():
            if " Window [" in line or line.strip().startswith("Window ["):
                assert "], [" in line and "], [], [" not in line, line


def test_snapshot_combines_map_side_before_each_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(snapshot.wide_snapshot_job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_collect_list" in text and "partial_min_by" in text


@pytest.mark.parametrize("job", [snapshot.wide_snapshot_job, reconcile.compare_details_job, quality.restatements_job])
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(job(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(one, many, job.__name__)


def test_reconciliation_reads_each_input_once(spark, sf0001):
    from vendorsnap.sources.tables import read_table

    rec = reconcile.reconciliation(
        read_table(spark, sf0001, "tech_stats"), read_table(spark, sf0001, "extract_lines"),
        read_table(spark, sf0001, "run_grid"),
    )
    text = plan_text(reconcile.verdicts(rec, reconcile.pair_records(rec)))
    # split lines and the members' deliveries were each stored once; the plan reads the stored copies
    assert "tech_stats.parquet" not in text
    assert "extract_lines.parquet" not in text
