"""Stored verdicts that deliveries or extract pages landed since have made stale, brought up to date.

The store is a log of verdicts.  Each says up to which time what had landed was taken into account, and the latest one of a
run counts.  A refresh looks only at what landed after that, finds the runs that it concerns, and appends their
new verdicts; all others are neither computed nor written again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.plans.reconcile import RUN_KEYS, VERDICT_COLUMNS, inputs_of_runs, reconcile_history
from vendorsnap.plans.republish import run_members
from vendorsnap.session import complete_parts, fresh_dir, materialize
from vendorsnap.sources.extract import with_run
from vendorsnap.sources.tables import read_table
from vendorsnap.spec import DEFAULT_SPEC, LONG_COLUMNS, SnapshotSpec

#: Days after its cutoff at which a page lands.
PAGE_DAYS = 10
DEFAULT_SINCE = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc)


def page_landing(cutoff: Column, days: int = PAGE_DAYS) -> Column:
    """When the pages of a cutoff land: midnight UTC some days after it."""
    return F.timestamp_seconds(F.unix_date(F.date_add(cutoff, days)).cast("long") * 86400)


def landed_before(long_df: DataFrame, extract_lines: DataFrame, end: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The deliveries and extract lines that had landed before a time."""
    lines = with_run(extract_lines).where(page_landing(F.col("cutoff")) < F.lit(end))
    return long_df.where(F.col("delivered_at") < F.lit(end)), lines.select(*extract_lines.columns)


def stored_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """The latest verdict of each run, with `seen_until`, the time before which all that had landed was used."""
    log = spark.read.parquet(*complete_parts(spark, store))
    row = F.struct(*VERDICT_COLUMNS, "seen_until")
    return log.groupBy(*RUN_KEYS).agg(F.max_by(row, "seen_until").alias("row")).select("row.*")


def store_verdicts(verdicts: DataFrame, store: str, seen_until: dt.datetime) -> None:
    """Append verdicts that used all that had landed before `seen_until`."""
    verdicts.select(*VERDICT_COLUMNS, F.lit(seen_until).alias("seen_until")).coalesce(1).write.parquet(f"{store}/part-{uuid.uuid4().hex}")


def stale_runs(verdicts: DataFrame, long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """(index_symbol, cutoff, new_rows, new_pages) of the runs for which something landed after their verdict.

    Counts the distinct deliveries of listed vendors for members of the run, and its pages.
    """
    seen = F.broadcast(verdicts.select(*RUN_KEYS, "seen_until"))  # one row per run of the grid
    least = verdicts.agg(F.min("seen_until")).first()[0]
    wanted = runs.join(seen, RUN_KEYS, "left_semi")
    new_rows = long_df.where((F.col("delivered_at") >= F.lit(least).cast("timestamp")) & F.col(spec.vendor_col).isin(*spec.vendors)).select(*LONG_COLUMNS).distinct()
    members = run_members(extract_lines, wanted, spec).withColumnRenamed("internalId", spec.key)
    rows = new_rows.join(members, ["cutoff", spec.key]).join(seen, RUN_KEYS).where("delivered_at >= seen_until").groupBy(*RUN_KEYS).agg(F.count("*").alias("new_rows"))
    pages = with_run(extract_lines.select("file_name").distinct()).join(seen, RUN_KEYS).where(page_landing(F.col("cutoff")) >= F.col("seen_until"))
    pages = pages.groupBy(*RUN_KEYS).agg(F.count("*").alias("new_pages"))
    return rows.join(pages, RUN_KEYS, "full").na.fill(0, ["new_rows", "new_pages"])


def refresh_stale_verdicts(spark: SparkSession, store: str, long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Replace the stored verdicts that are stale; one row for each, with the names of the columns that changed.

    A second refresh without anything new finds no stale verdict and writes nothing.
    """
    before = materialize(stored_verdicts(spark, store))
    stale = materialize(stale_runs(before, long_df, extract_lines, runs))
    changed = F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(VERDICT_COLUMNS)])
    fresh = before.limit(0)
    if not stale.isEmpty():
        grid = runs.join(F.broadcast(stale), RUN_KEYS, "left_semi")
        fresh = materialize(reconcile_history(*inputs_of_runs(long_df, extract_lines, grid), grid))
        store_verdicts(fresh, store, _after_all(long_df, extract_lines))
    joined = stale.join(before.alias("old"), RUN_KEYS).join(fresh.alias("new"), RUN_KEYS)
    return joined.select(*RUN_KEYS, "new_rows", "new_pages", F.array_compact(changed).alias("changed"))


def _after_all(long_df: DataFrame, extract_lines: DataFrame) -> dt.datetime:
    """A time after everything that has landed."""
    last = [
        long_df.agg(F.max(F.unix_seconds("delivered_at"))).first()[0],
        with_run(extract_lines).agg(F.max(F.unix_seconds(page_landing(F.col("cutoff"))))).first()[0],
    ]
    return dt.datetime.fromtimestamp(max(x or 0 for x in last) + 1, dt.timezone.utc)


def refresh_stale_verdicts_job(spark: SparkSession, root: str, since: dt.datetime = DEFAULT_SINCE, store: str | None = None) -> DataFrame:
    """Store the verdicts of all runs before a time as they were then, and bring the stale ones up to date."""
    long_df, lines, runs = (read_table(spark, root, name) for name in ("tech_stats", "extract_lines", "run_grid"))
    store = store or fresh_dir(spark, "verdict_log")
    runs = runs.where(page_landing(F.col("cutoff"), days=0) < F.lit(since))
    store_verdicts(reconcile_history(*landed_before(long_df, lines, since), runs), store, since)
    return refresh_stale_verdicts(spark, store, long_df, lines, runs)
