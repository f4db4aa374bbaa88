"""Vendor rows through SQL: a table function per (cutoff, vendor) and stored query text with bound parameters."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.operators.reshape import tag_vendor
from vendorsnap.plans.snapshot import as_date
from vendorsnap.sources.tables import read_table
from vendorsnap.spec import LISTED_VENDORS, LONG_COLUMNS

SQL_DIR = Path(__file__).parent


def snapshot_at(long_df: DataFrame, cutoff, vendor: str) -> DataFrame:
    """One vendor's rows at exactly one cutoff, without the vendor column; both filters reach the scan."""
    return long_df.where(
        (F.col("cutoff") == F.lit(as_date(cutoff))) & (F.col("vendor") == F.lit(vendor))
    ).drop("vendor")


def snapshot_at_job(spark: SparkSession, root: str, cutoff: str = "2024-12-31", vendor: str = "TechTrendMetaverse") -> DataFrame:
    """One vendor's rows at one cutoff without the vendor column, as its table function returns them."""
    return snapshot_at(read_table(spark, root, "tech_stats"), cutoff, vendor)


def tag_vendor_job(spark: SparkSession, root: str, cutoff: str = "2024-12-31") -> DataFrame:
    """Each listed vendor's rows labelled with a vendor column and stacked, repeats kept (UNION ALL)."""
    long_df = read_table(spark, root, "tech_stats")
    frames = [tag_vendor(snapshot_at(long_df, cutoff, v), v) for v in LISTED_VENDORS]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return stacked.select(*LONG_COLUMNS)


def register_vendor_rows_function(spark: SparkSession, view: str = "vendor_deliveries") -> None:
    """Create the SQL table function vendor_rows_at(cutoff_key, vendor) over a registered view."""
    cols = ", ".join(c for c in LONG_COLUMNS if c != "vendor")
    types = (
        "cutoff DATE, entityId STRING, owner STRING, totalPatents BIGINT, environment BIGINT, "
        "environmentWorldClass BIGINT, technologyName STRING, technologyCode STRING, "
        "totalPatentsInTechnology BIGINT, worldClassPatentsInTechnology DOUBLE, specialisation DOUBLE, "
        "batch_id BIGINT, delivered_at TIMESTAMP"
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION vendor_rows_at(cutoff_key INT, vendor_name STRING)
        RETURNS TABLE ({types})
        RETURN SELECT {cols} FROM {view}
               WHERE cutoff = to_date(CAST(cutoff_key AS STRING), 'yyyyMMdd') AND vendor = vendor_name
        """
    )


def cutoff_key(text: str) -> int:
    """'YYYY-MM-DD' as the integer yyyymmdd; raises ValueError for an invalid date."""
    d = dt.datetime.strptime(text, "%Y-%m-%d").date()
    return d.year * 10000 + d.month * 100 + d.day


def sql_template_cutoff_job(spark: SparkSession, root: str, cutoff: str = "2024-12-31") -> DataFrame:
    """The stored vendor-rows SQL text run with the cutoff bound as a yyyymmdd parameter."""
    key = cutoff_key(cutoff)
    read_table(spark, root, "tech_stats").createOrReplaceTempView("vendor_deliveries")
    register_vendor_rows_function(spark)
    return spark.sql((SQL_DIR / "vendor_rows_at_cutoff.sql").read_text(), args={"cutoff_key": key}).select(*LONG_COLUMNS)


# ---- equivalent SQL (DuckDB over the same tables) -------------------------------------------------

SNAPSHOT_AT_SQL = """
SELECT * EXCLUDE (vendor) FROM tech_stats
WHERE cutoff = DATE '2024-12-31' AND vendor = 'TechTrendMetaverse'
"""

TAG_VENDOR_SQL = """
SELECT * FROM tech_stats
WHERE cutoff = DATE '2024-12-31'
  AND vendor IN ('TechTrendEnergyPatent', 'TechTrendLithiumBatteries', 'TechTrendMetaverse')
"""

SQL_TEMPLATE_CUTOFF_SQL = """
SELECT DISTINCT * FROM tech_stats
WHERE cutoff = DATE '2024-12-31'
  AND vendor IN ('TechTrendEnergyPatent', 'TechTrendLithiumBatteries', 'TechTrendMetaverse')
"""
