"""The command-line check: unknown runs are rejected before work, failures give a non-zero status."""

import os

import pytest
from pyspark.sql import functions as F

from vendorsnap.plans import run_check as C
from vendorsnap.sources.tables import read_table


def test_unknown_run_rejected_before_work(spark, sf0001, scratch):
    code = C.main(["--data", sf0001, "--index", "XMV1", "--cutoffs", "2024-12-31", "2019-01-31", "--out", scratch])
    assert code == 2
    assert not os.path.exists(scratch)


def test_requested_runs_match_grid(spark, sf0001):
    grid = read_table(spark, sf0001, "run_grid")
    with pytest.raises(C.UnknownRuns):
        C.requested_runs(grid, "NOPE", None)
    runs = C.requested_runs(grid, "XMV1", ["2024-12-31", "2024-11-29"])
    assert sorted(r.cutoff.isoformat() for r in runs.collect()) == ["2024-11-29", "2024-12-31"]


def test_check_writes_findings_and_verdicts(spark, sf0001, scratch):
    code = C.main(["--data", sf0001, "--index", "XMV1", "--out", scratch])
    verdicts = spark.read.parquet(f"{scratch}/verdicts")
    findings = spark.read.parquet(f"{scratch}/findings")
    n_runs = read_table(spark, sf0001, "run_grid").where(F.col("index_symbol") == "XMV1").count()
    assert verdicts.count() == n_runs
    assert findings.count() > 0
    all_passed = verdicts.where(~F.col("passed")).count() == 0
    assert code == (0 if all_passed else 1)
