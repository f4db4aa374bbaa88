"""Stored tables kept current by incremental jobs.

The jobs write Parquet folders only; each write is a Spark job whose output is
committed as a whole, so a stopped job leaves either the previous or the new
state of what it writes.  Every job is idempotent: running it again with nothing
new changes nothing, and re-applying input that was already applied gives the
same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.operators.joins import anti_join_checked, semi_join_checked
from vendorsnap.plans.reconcile import VERDICT_COLUMNS, inputs_of_runs, reconcile_history
from vendorsnap.plans.snapshot import grid_cutoffs, read_partitioned, wide_snapshot, write_partitioned_by_cutoff
from vendorsnap.session import complete_parts, fresh_dir, path_exists
from vendorsnap.sources.tables import read_table
from vendorsnap.spec import LONG_COLUMNS

GRAIN = ["cutoff", "vendor", "entityId", "technologyName"]
_LEDGER = "batch_id bigint, cutoff date, rows bigint, hash bigint, step int"


def latest_per_grain(rows: DataFrame) -> DataFrame:
    """The row with the greatest (delivered_at, batch_id) per grain; ties go to the greatest row.

    A partial aggregate: every map task keeps one row per grain before the
    shuffle.  Null technologyName is a grain value of its own.
    """
    others = [c for c in LONG_COLUMNS if c not in ("delivered_at", "batch_id", *GRAIN)]
    latest = rows.groupBy(*GRAIN).agg(F.max(F.struct("delivered_at", "batch_id", *others)).alias("row"))
    return latest.select(*[F.col(c) if c in GRAIN else F.col("row")[c].alias(c) for c in LONG_COLUMNS])


def latest_in_ranges(rows: DataFrame) -> DataFrame:
    """`latest_per_grain` with a range of grains in each task: rows are shuffled once, and each task covers few cutoffs."""
    return latest_per_grain(rows.repartitionByRange(*GRAIN))


def batch_states(deliveries: DataFrame) -> DataFrame:
    """Per batch and cutoff, its number of rows and a hash of them that does not depend on their order."""
    # Upper halves of hashes, so that their sum fits a long for four billion rows.
    half = F.shiftright(F.xxhash64(*LONG_COLUMNS), 32)
    return deliveries.groupBy("batch_id", "cutoff").agg(F.count("*").alias("rows"), F.sum(half).alias("hash"))


def _applied_states(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """Number of finished steps in a ledger of batches, and the state in which each batch and cutoff was last applied."""
    parts = complete_parts(spark, path)
    if not parts:
        return 0, None
    log = spark.read.schema(_LEDGER).parquet(*parts)
    last = log.groupBy("batch_id", "cutoff").agg(F.max_by(F.struct("rows", "hash"), "step").alias("last"))
    return len(parts), last.select("batch_id", "cutoff", "last.*")


def _record_batches(spark: SparkSession, states: list[tuple], step: int, path: str) -> None:
    spark.createDataFrame([(*state, step) for state in states], _LEDGER).coalesce(1).write.parquet(f"{path}/part-{uuid.uuid4().hex}")


def _pending(spark: SparkSession, store: str, deliveries: DataFrame) -> tuple[list[tuple], int]:
    """States (batch_id, cutoff, rows, hash) that were not applied yet, and the number of the next step.

    A batch of which more rows have landed since it was applied has another state and is pending again.
    The states are one small aggregate (new batches times the cutoffs they touch), gathered once to decide what
    to rebuild and what to record.
    """
    step, applied = _applied_states(spark, f"{store}/applied")
    states = batch_states(deliveries)
    found = states if applied is None else anti_join_checked(states, applied, ["batch_id", "cutoff", "rows", "hash"])
    return [tuple(r) for r in found.collect()], step


def _listed_folders(spark: SparkSession, store: str) -> tuple[int, dict]:
    """Number of the newest complete list of a delivery store, and the merge that wrote each cutoff's current rows."""
    lists = complete_parts(spark, f"{store}/current")
    if not lists:
        return 0, {}
    return int(lists[-1].rsplit("/", 1)[1].split("-")[0]), {r.cutoff: r.merge for r in spark.read.parquet(lists[-1]).collect()}


def _rows_of_merges(spark: SparkSession, store: str, merges: dict, like: DataFrame) -> DataFrame:
    """Stored rows of the given cutoffs, each from the folder of its merge."""
    schema = like.select(*LONG_COLUMNS).schema
    if not merges:
        return spark.createDataFrame([], schema)
    paths = [f"{store}/rows/merge={merge}/cutoff={cutoff}" for cutoff, merge in merges.items()]
    return spark.read.schema(schema).option("basePath", f"{store}/rows").parquet(*paths).select(*LONG_COLUMNS)


def current_deliveries(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    """The latest row per grain of a delivery store, with the column types of `like`; no rows before the first merge."""
    return _rows_of_merges(spark, store, _listed_folders(spark, store)[1], like)


def rejected_deliveries(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    """Delivered rows without an entity key.

    Every merge adds its rejects.  Equal rows count as often as the merge with most of
    them has them, so a merge that was stopped and repeated adds nothing.
    """
    like = like.select(*LONG_COLUMNS)
    if not path_exists(spark, f"{store}/rejects"):
        return spark.createDataFrame([], like.schema)
    stored = read_partitioned(spark, f"{store}/rejects", like.withColumn("merge", F.lit("")))
    copies = stored.groupBy("merge", *LONG_COLUMNS).agg(F.count("*").alias("copies"))
    most = copies.groupBy(*LONG_COLUMNS).agg(F.max("copies").alias("copies"))
    return most.select(*LONG_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*LONG_COLUMNS)


def merge_deliveries(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Merge delivery rows into the store that `current_deliveries` reads.

    For the cutoffs that the rows touch, stored and new rows are reduced to the latest
    row per grain and written to a new folder.  A small list of each cutoff's folder,
    written last, makes them current, so a stop at any point leaves the previous state
    whole.  Other cutoffs are neither read nor written.  Rows without an entity key go
    to the rejects.  Merging the same rows twice changes nothing.  One merge may run at
    a time; folders that no list names any more stay, as a reader may still use them.
    """
    rows, merge = rows.select(*LONG_COLUMNS), uuid.uuid4().hex
    keyed = F.col("entityId").isNotNull()
    found = rows.groupBy("cutoff").agg(F.count_if(keyed).alias("good"), F.count_if(~keyed).alias("bad")).collect()
    if any(r.bad for r in found):
        rows.where(~keyed).withColumn("merge", F.lit(merge)).write.mode("append").parquet(f"{store}/rejects")
    touched = [r.cutoff for r in found if r.good]
    if not touched:
        return
    number, merges = _listed_folders(spark, store)
    stored = _rows_of_merges(spark, store, {c: merges[c] for c in touched if c in merges}, rows)
    # As each task covers one or two cutoffs, there are few files per cutoff partition.
    latest = latest_in_ranges(stored.unionByName(rows.where(keyed)))
    write_partitioned_by_cutoff(latest, f"{store}/rows/merge={merge}")
    listed = spark.createDataFrame(list((merges | dict.fromkeys(touched, merge)).items()), "cutoff date, merge string")
    listed.coalesce(1).write.parquet(f"{store}/current/{number + 1:012d}-{merge}")


def delivery_upsert(spark: SparkSession, store: str, deliveries: DataFrame) -> DataFrame:
    """Apply every batch not yet applied as it is now and return the current table.

    Pending batches are merged in one job; because the kept row per grain is a
    maximum, this equals merging them one by one in ascending batch_id order, and
    a batch that has grown since can be merged again whole.  Applied states are
    recorded after the merge, so a stop before that point only means the batches
    are merged again, which changes nothing.
    """
    states, step = _pending(spark, store, deliveries)
    if states:
        keys = spark.createDataFrame([s[:2] for s in states], "batch_id bigint, cutoff date")
        merge_deliveries(spark, store, semi_join_checked(deliveries, keys, ["batch_id", "cutoff"]))
        _record_batches(spark, states, step, f"{store}/applied")
    return current_deliveries(spark, store, deliveries)


def delivery_upsert_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Current latest-row table after merging every delivery batch, stored below the shared folder."""
    return delivery_upsert(spark, store or fresh_dir(spark, "deliveries"), read_table(spark, root, "tech_stats"))


# ---- wide snapshot kept current by cutoff partitions ----------------------------------------------


def refresh_snapshot_partitions(spark: SparkSession, store: str, deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Rebuild only the grid cutoffs that new or grown batches touch, replacing those partitions whole.

    The pending batches and cutoffs are gathered once; the touched cutoffs, a
    subset of the run grid's dates, filter the rebuild, which then reads every
    row of just those cutoffs (a pushed-down filter on the delivery table).
    """
    states, step = _pending(spark, store, deliveries)
    grid = {r.cutoff for r in grid_cutoffs(runs).collect()}
    touched = sorted({s[1] for s in states} & grid)
    if touched:
        rebuilt = wide_snapshot(deliveries.where(F.col("cutoff").isin(touched)), by_range=True)
        write_partitioned_by_cutoff(rebuilt, f"{store}/wide")
    if states:
        _record_batches(spark, states, step, f"{store}/applied")
    template = wide_snapshot(deliveries.limit(0))
    if not path_exists(spark, f"{store}/wide"):
        return template
    return read_partitioned(spark, f"{store}/wide", template)


def snapshot_partition_refresh_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored wide snapshot kept current by rebuilding the cutoffs that new batches touch."""
    return refresh_snapshot_partitions(
        spark, store or fresh_dir(spark, "wide_snapshot_store"), read_table(spark, root, "tech_stats"),
        read_table(spark, root, "run_grid"),
    )


# ---- restartable verdicts ------------------------------------------------------------------------


def stored_verdicts(spark: SparkSession, store: str) -> DataFrame | None:
    """Verdicts of the committed parts of a verdict store, one row per run; None when empty."""
    parts = complete_parts(spark, store)
    if not parts:
        return None
    return spark.read.parquet(*parts).dropDuplicates(["index_symbol", "cutoff"]).select(*VERDICT_COLUMNS)


def reconcile_history_incremental(
    spark: SparkSession, store: str, long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame,
    runs_per_part: int | None = None,
) -> DataFrame:
    """Compute verdicts only for runs not stored yet and append them, `runs_per_part` runs per write.

    Each part is a separate committed write; a part that did not finish has no
    _SUCCESS marker and is ignored, so its runs are computed again next time.
    """
    done = stored_verdicts(spark, store)
    grid = runs.select("index_symbol", "cutoff", "vendor_items").distinct()
    pending = grid if done is None else grid.join(done.select("index_symbol", "cutoff"), ["index_symbol", "cutoff"], "left_anti")
    # The run grid is a small fixed-size table; its pending keys decide how to cut the work.
    keys = [(r.index_symbol, r.cutoff) for r in pending.select("index_symbol", "cutoff").orderBy("cutoff", "index_symbol").collect()]
    step = runs_per_part or max(1, len(keys))
    for i in range(0, len(keys), step):
        chunk = spark.createDataFrame(keys[i : i + step], "index_symbol string, cutoff date")
        chunk_runs = grid.join(F.broadcast(chunk), ["index_symbol", "cutoff"], "left_semi")
        inputs = (long_df, extract_lines) if done is None and step >= len(keys) else inputs_of_runs(long_df, extract_lines, chunk)
        verdicts = reconcile_history(*inputs, chunk_runs)
        verdicts.write.mode("overwrite").parquet(f"{store}/part-{uuid.uuid4().hex}")
    result = stored_verdicts(spark, store)
    return result if result is not None else reconcile_history(long_df, extract_lines, runs.limit(0))


def reconcile_history_incremental_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Grid verdicts computed only for runs not yet stored, appended to a verdict store."""
    return reconcile_history_incremental(
        spark, store or fresh_dir(spark, "verdict_store"), read_table(spark, root, "tech_stats"),
        read_table(spark, root, "extract_lines"), read_table(spark, root, "run_grid"),
    )


# ---- snapshot as known at a point in time ---------------------------------------------------------


def snapshot_as_of(deliveries: DataFrame, as_of) -> DataFrame:
    """The vendor snapshot valid on date `as_of`, as known from what had been delivered by then.

    Only rows delivered before 00:00 UTC of the next day count.  For each
    (vendor, entity) the latest cutoff on or before `as_of` that has such rows is
    chosen, and within it each technology grain keeps its latest delivered state
    (greatest delivered_at, batch_id).  The chosen cutoff per (vendor, entity) is
    one partial aggregate, joined back on (vendor, entity, cutoff); no window over
    an entity's whole history is needed, so a large entity costs one aggregate row.
    """
    from vendorsnap.functions.scalars import utc_midnight_seconds
    from vendorsnap.plans.snapshot import as_date

    day = as_date(as_of)
    known = deliveries.where(
        F.col("entityId").isNotNull()
        & (F.col("cutoff") <= F.lit(day))
        & (F.unix_seconds("delivered_at") < utc_midnight_seconds(F.date_add(F.lit(day), 1)))
    )
    chosen = known.groupBy("vendor", "entityId").agg(F.max("cutoff").alias("cutoff"))
    current = known.join(chosen, ["vendor", "entityId", "cutoff"], "left_semi")
    return latest_per_grain(current).withColumn("as_of", F.lit(day)).select("as_of", *LONG_COLUMNS)


def snapshot_as_of_job(spark: SparkSession, root: str, as_of: str = "2023-06-30") -> DataFrame:
    """The vendor snapshot valid on a date, as known from deliveries made by then."""
    return snapshot_as_of(read_table(spark, root, "tech_stats"), as_of)
