"""Streaming jobs over extract pages as their lines land.

Lines of a page may arrive in any order and mixed with other pages, and a data
line can only be read with its own page's header.  The ingest keeps two small
states: the headers seen so far, and the lines that still wait for theirs.  A
data line is parsed in the micro-batch that completes it, so each is emitted once and
pages that have been read are not read again.  Outputs of an epoch are written to
that epoch's folder, so a batch replayed after a restart replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.plans.reconcile import VERDICT_COLUMNS, reconcile_history
from vendorsnap.plans.snapshot import read_partitioned
from vendorsnap.session import fresh_dir, materialize, path_exists
from vendorsnap.sources import extract as X
from vendorsnap.sources.tables import read_table
from vendorsnap.streaming.sources import run_available, stream_table

LINE_COLUMNS = ["file_name", "line_no", "line"]
_LINES = "file_name string, line_no bigint, line string"


def _write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: list[str] | None = None) -> None:
    parts = ["epoch"] + (partition_by or [])
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def land(batch: DataFrame, landed: str, epoch_id: int) -> None:
    """Store a micro-batch of lines under its epoch."""
    _write_epoch(batch.select(*LINE_COLUMNS), landed, epoch_id)


def _stored(spark: SparkSession, path: str, schema: str, epochs: str) -> DataFrame:
    """Rows of the epochs of a stored table that the condition picks; none before the first is written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, epoch bigint")
    return spark.read.schema(f"{schema}, epoch bigint").parquet(path).where(epochs)


def waiting_lines(spark: SparkSession, store: str, epoch_id: int) -> DataFrame:
    """Data lines that had landed by the end of an epoch and whose page still had no header."""
    return _stored(spark, f"{store}/waiting", _LINES, f"epoch = {epoch_id}").select(*LINE_COLUMNS)


def ingest_lines(batch: DataFrame, store: str, epoch_id: int) -> None:
    """Parse the lines that a micro-batch completes, and keep its headers and the lines that still wait."""
    spark = batch.sparkSession
    # Lines of the batch are used several times, and a stream's source should be read once.
    batch = materialize(batch.select(*LINE_COLUMNS))
    new_headers = batch.where("line_no = 0")
    headers = _stored(spark, f"{store}/headers", _LINES, f"epoch < {epoch_id}").select(*LINE_COLUMNS).unionByName(new_headers)
    data = materialize(batch.where("line_no > 0").unionByName(waiting_lines(spark, store, epoch_id - 1)))
    files = data.select("file_name").distinct()
    # Which of these are broadcast is left to Spark, which measures them.
    used = headers.join(files, "file_name", "left_semi")
    ready = materialize(data.join(used.select("file_name"), "file_name", "left_semi").unionByName(used))
    _write_epoch(X.ingest(ready), f"{store}/rows", epoch_id)
    _write_epoch(X.quarantine(ready), f"{store}/quarantine", epoch_id)
    _write_epoch(data.join(used.select("file_name"), "file_name", "left_anti"), f"{store}/waiting", epoch_id)
    _write_epoch(new_headers, f"{store}/headers", epoch_id)


def ingest_stream(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Parse lines as they land; parsed rows and malformed lines are appended per epoch.

    Lines of a page whose header never comes stay in `waiting_lines`.
    """
    run_available(stream.select(*LINE_COLUMNS).writeStream.foreachBatch(lambda batch, epoch_id: ingest_lines(batch, store, epoch_id)), checkpoint)
    like = X.ingest(spark.createDataFrame([], _LINES))
    return read_partitioned(spark, f"{store}/rows", like) if path_exists(spark, f"{store}/rows") else like


def extract_stream_ingest_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Extract pages parsed as their lines land, stored below the shared folder."""
    base = store or fresh_dir(spark, "extract_stream")
    return ingest_stream(spark, stream_table(spark, root, "extract_lines"), base, f"{base}/_checkpoint")


def reconcile_stream(
    spark: SparkSession, stream: DataFrame, long_df: DataFrame, runs: DataFrame, store: str, checkpoint: str
) -> DataFrame:
    """Recompute the verdict of every grid run touched by a micro-batch from all its landed lines.

    Each epoch appends the new verdicts of its touched runs as one small part
    (replacing that epoch's part when a batch is replayed after a restart); the
    stored table is read as the latest epoch's row per run, so a page arriving
    later for a reported run replaces that run's row.
    """

    def step(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        land(batch, f"{store}/landed", epoch_id)
        lines = s.read.parquet(f"{store}/landed").where(F.col("epoch") <= epoch_id)
        touched = X.with_run(lines.where(F.col("epoch") == epoch_id).select("file_name").distinct()).select(
            "index_symbol", "cutoff"
        ).distinct()
        run_lines = X.with_run(lines).join(F.broadcast(touched), ["index_symbol", "cutoff"], "left_semi")
        batch_runs = runs.join(F.broadcast(touched), ["index_symbol", "cutoff"], "left_semi")
        # The cutoffs of one micro-batch are few; naming them lets the deliveries
        # scan skip every other cutoff.
        cutoffs = sorted({r.cutoff for r in touched.select("cutoff").distinct().collect() if r.cutoff is not None})
        verdicts = reconcile_history(
            long_df.where(F.col("cutoff").isin(cutoffs)), run_lines.select(*LINE_COLUMNS), batch_runs
        )
        _write_epoch(verdicts.coalesce(1), f"{store}/verdicts", epoch_id)

    run_available(stream.select(*LINE_COLUMNS).writeStream.foreachBatch(step), checkpoint)
    like = reconcile_history(long_df.limit(0), spark.createDataFrame([], _LINES), runs.limit(0))
    if not path_exists(spark, f"{store}/verdicts"):
        return like
    return latest_verdicts(read_partitioned(spark, f"{store}/verdicts", like.withColumn("epoch", F.lit(0).cast("bigint"))))


def latest_verdicts(log: DataFrame) -> DataFrame:
    """The row of each run from its latest epoch in an append-only verdict log."""
    row = F.struct(*[F.col(c) for c in VERDICT_COLUMNS])
    latest = log.groupBy("index_symbol", "cutoff").agg(F.max_by(row, F.col("epoch")).alias("row"))
    return latest.select("row.*")


def extract_stream_reconcile_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-run verdicts recomputed as extract pages land, stored below the shared folder."""
    base = store or fresh_dir(spark, "extract_stream_verdicts")
    return reconcile_stream(
        spark, stream_table(spark, root, "extract_lines"), read_table(spark, root, "tech_stats"),
        read_table(spark, root, "run_grid"), base, f"{base}/_checkpoint",
    )
