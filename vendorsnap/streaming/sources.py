"""Streaming reads of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendorsnap.session import is_folder


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read table `name` of folder `root` as a file stream: new Parquet files are picked up as they land.

    A table that is a folder is streamed part file by part file.  A single file is
    matched by its exact name inside `root`, since a stream needs a folder to watch.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path) if is_folder(spark, path) else reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_folder(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file landing in `folder` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, wait for it and return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
