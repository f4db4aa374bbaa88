"""Streaming jobs over the vendor delivery stream.

The latest-row table is kept with a micro-batch merge: each batch is merged into
the stored table exactly like a delivery batch, and because the kept row per
grain is a maximum, rows that arrive late (however late) still win when they
should, and a batch replayed after a restart changes nothing.  The lateness
counts are a streaming aggregation whose state lives in the checkpoint, so a
restart continues from saved progress without counting any row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.functions.scalars import delivered_late
from vendorsnap.plans.incremental import current_deliveries, merge_deliveries
from vendorsnap.session import fresh_dir, path_exists
from vendorsnap.streaming.sources import run_available, stream_table


def latest_deliveries(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Merge every micro-batch of `stream` into the current table at `store` and return that table."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_deliveries(batch.sparkSession, store, batch)

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return current_deliveries(spark, store, stream)


def delivery_stream_latest_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Latest row per grain maintained from the delivery stream, stored below the shared folder."""
    base = store or fresh_dir(spark, "delivery_stream")
    return latest_deliveries(spark, stream_table(spark, root, "tech_stats"), base, f"{base}/_checkpoint")


def lateness_counts(stream: DataFrame, days: int = 5) -> DataFrame:
    """Streaming counts per (cutoff, vendor) of rows on time and late, with first and last arrival."""
    late = delivered_late("cutoff", "delivered_at", days)
    return stream.groupBy("cutoff", "vendor").agg(
        F.count_if(~late).alias("on_time"),
        F.count_if(late).alias("late"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def delivery_lateness(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the lateness counts over everything available; each batch rewrites the full result table."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(lateness_counts(stream).writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    cols = ["cutoff", "vendor", "on_time", "late", "first_delivered_at", "last_delivered_at"]
    if not path_exists(spark, out):
        return lateness_counts(spark.createDataFrame([], stream.schema)).select(*cols)
    return spark.read.parquet(out).select(*cols)


def delivery_lateness_stream_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """On-time and late row counts per cutoff and vendor, maintained from the delivery stream."""
    base = store or fresh_dir(spark, "delivery_lateness")
    return delivery_lateness(spark, stream_table(spark, root, "tech_stats"), f"{base}/counts", f"{base}/_checkpoint")
