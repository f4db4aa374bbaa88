"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as Parquet under folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def listed_vendor_runs(runs: DataFrame) -> DataFrame:
    """One row per (index_symbol, cutoff, vendor) from the comma-separated vendor lists of a run grid."""
    from pyspark.sql import functions as F

    return runs.select(
        "index_symbol", "cutoff", F.explode(F.split("vendor_items", ",")).alias("vendor")
    )
