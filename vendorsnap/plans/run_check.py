"""Command-line check of published extracts against vendor deliveries.

    python -m vendorsnap.plans.run_check --data DIR --index XMV1 --cutoffs 2024-11-29 2024-12-31 --out OUT

Runs the whole reconciliation for the requested runs in one Spark plan, writes
the record-level findings (partitioned by cutoff) and the verdicts under OUT,
prints one line per run and exits with status 1 when any run fails.  Requested
runs that are not in the run grid are rejected before any work starts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.plans.reconcile import VERDICT_COLUMNS, findings, inputs_of_runs, pair_records, reconciliation, verdicts, write_findings
from vendorsnap.session import fresh_dir
from vendorsnap.sources.tables import read_table


class UnknownRuns(ValueError):
    """Requested (index, cutoff) pairs that are not runs of the grid."""


def requested_runs(grid: DataFrame, index: str | None, cutoffs: list[str] | None) -> DataFrame:
    """Grid rows for an index and cutoffs; raises UnknownRuns for requested pairs missing from the grid."""
    runs = grid
    if index is not None:
        runs = runs.where(F.col("index_symbol") == index)
    if cutoffs:
        dates = [dt.date.fromisoformat(c) for c in cutoffs]
        wanted = grid.sparkSession.createDataFrame([(d,) for d in dates], "cutoff date")
        unknown = sorted(r.cutoff.isoformat() for r in wanted.join(runs, "cutoff", "left_anti").distinct().collect())
        if unknown:
            raise UnknownRuns("not in the run grid: " + ", ".join(f"{index or 'any index'}/{d}" for d in unknown))
        runs = runs.where(F.col("cutoff").isin(dates))
    elif index is not None and runs.isEmpty():
        raise UnknownRuns(f"index {index} has no runs in the grid")
    return runs


def run_check(
    spark: SparkSession, root: str, index: str | None = None, cutoffs: list[str] | None = None, out: str | None = None
) -> DataFrame:
    """Verdicts of the requested runs (default: every grid run); findings and verdicts are stored under `out`."""
    runs = requested_runs(read_table(spark, root, "run_grid"), index, cutoffs)
    inputs = read_table(spark, root, "tech_stats"), read_table(spark, root, "extract_lines")
    if index is not None or cutoffs:
        inputs = inputs_of_runs(*inputs, runs)
    rec = reconciliation(*inputs, runs)
    out = out or fresh_dir(spark, "run_check")
    write_findings(findings(rec), f"{out}/findings")
    verdicts(rec, pair_records(rec)).write.mode("overwrite").parquet(f"{out}/verdicts")
    return spark.read.parquet(f"{out}/verdicts").select(*VERDICT_COLUMNS)


def run_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of every grid run, with findings and verdicts stored below the shared folder."""
    return run_check(spark, root)


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: parse arguments, run the check, print one line per run, return the exit status."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder holding tech_stats, extract_lines and run_grid")
    parser.add_argument("--index", help="index symbol; default every index of the grid")
    parser.add_argument("--cutoffs", nargs="*", help="cutoff dates YYYY-MM-DD; default every cutoff of the index")
    parser.add_argument("--out", help="folder for findings and verdicts; default below spark.checkpoint.dir")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    from vendorsnap.session import build_session

    spark = build_session(args.master)
    try:
        result = run_check(spark, args.data, args.index, args.cutoffs, args.out)
    except UnknownRuns as e:
        print(f"error: {e}", file=sys.stderr)
        return 2
    rows = result.orderBy("index_symbol", "cutoff").collect()
    for r in rows:
        print(f"{r.index_symbol} {r.cutoff.isoformat()} {'PASS' if r.passed else 'FAIL'} "
              f"match={r.n_match} mismatch={r.n_mismatch} only_source={r.n_only_source} "
              f"only_published={r.n_only_published} bad_cells={r.bad_cells} duplicate_keys={r.duplicate_keys} "
              f"missing_columns={r.missing_columns}")
    return 0 if rows and all(r.passed for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main())
