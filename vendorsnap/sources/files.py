"""Reading landed files directly: extract pages as numbered lines, CSV exports with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.sources.export import EXPORT_BIGINT, EXPORT_COLUMNS, EXPORT_DOUBLE, missing_to_null, to_long


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as rows of (file_name, line_no, line), line 0 being each file's first line.

    Each file is read whole by one task (extract pages are small, one index's
    members at one date), split on line ends and numbered; a final line end
    does not make an extra empty line.  The result feeds the same parsers as
    lines held in a table.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
    body = F.regexp_replace("value", r"\r?\n\z", "")
    return files.select(
        "file_name", F.posexplode(F.split(body, r"\r?\n")).alias("line_no", "line")
    ).select("file_name", F.col("line_no").cast("bigint"), "line")


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV export files read in parallel, columns bound by header name and typed.

    Every column is read as text first (quotes doubled inside quoted values,
    nothing trimmed), then the usual missing-value spellings become null and the
    count and ratio columns are cast, exactly as for export lines held in a table.
    """
    raw = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("inferSchema", "false")
        .csv(path)
    )
    cols = []
    for c in EXPORT_COLUMNS:
        v = missing_to_null(F.coalesce(F.col(f"`{c}`"), F.lit(""))) if c in raw.columns else F.lit(None).cast("string")
        if c in EXPORT_BIGINT:
            v = to_long(v)
        elif c in EXPORT_DOUBLE:
            v = v.try_cast("double")
        cols.append(v.alias(c))
    return raw.select(F.col("_metadata.file_path").alias("file_name"), *cols)
