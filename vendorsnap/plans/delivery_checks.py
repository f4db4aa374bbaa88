"""Checks of the vendor deliveries against what vendors announced and against themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.operators.components import component_labels
from vendorsnap.session import materialize
from vendorsnap.sources.tables import read_table

BATCH_KEYS = ["batch_id", "vendor", "cutoff"]

#: Counts that are part of other counts of the same row, in ascending order of their names.
WHOLES = {
    "environment": ("totalPatents",),
    "environmentWorldClass": ("environment",),
    "totalPatentsInTechnology": ("environment",),
    "worldClassPatentsInTechnology": ("totalPatentsInTechnology", "environmentWorldClass"),
}


def manifest_differences(long_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Batches that never arrived, came with another number of distinct rows, or were never announced.

    A batch is matched by its id, vendor and cutoff; one sent for another vendor or cutoff than announced is
    reported on both sides.  An announcement without a row count is met by any delivery.
    """
    delivered = long_df.distinct().groupBy(*BATCH_KEYS).agg(F.count("*").alias("delivered"))
    announced = manifest.select(*BATCH_KEYS, F.col("row_count").cast("bigint").alias("announced_rows"), F.lit(True).alias("announced")).distinct()
    finding = (
        F.when(F.col("delivered").isNull(), "never_arrived")
        .when(F.col("announced").isNull(), "not_announced")
        .when(F.col("announced_rows") != F.col("delivered"), "wrong_count")
    )
    both = announced.join(delivered, BATCH_KEYS, "full").withColumn("finding", finding).where(F.col("finding").isNotNull())
    return both.select(*BATCH_KEYS, "finding", "announced_rows", F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered_rows"))


def count_contradictions(long_df: DataFrame) -> DataFrame:
    """Delivered rows in which a part is greater than a whole it belongs to, with the names of such parts.

    Missing counts (null or NaN) contradict nothing.
    """
    exceeds = lambda part, whole: F.coalesce((F.col(part) > F.col(whole)) & ~F.isnan(F.col(part).cast("double")), F.lit(False))
    flags = []
    for part, wholes in WHOLES.items():
        flag = exceeds(part, wholes[0])
        for whole in wholes[1:]:
            flag = flag | exceeds(part, whole)
        flags.append(F.when(flag, F.lit(part)))
    rows = long_df.select("cutoff", "vendor", "entityId", "technologyName", "batch_id", "delivered_at", F.array_compact(F.array(*flags)).alias("parts"))
    return rows.where(F.size("parts") > 0)


def company_groups(long_df: DataFrame) -> DataFrame:
    """Entity keys with the smallest key of their company and its number of keys.

    Keys delivered with the same owner, in lower case and without outer spaces, belong to one company, also through
    chains of other keys.  An owner links each of its keys to its smallest one only, so a common owner costs one
    link a key.  Missing and blank owners link nothing.
    """
    named = long_df.where(F.col("entityId").isNotNull()).select("entityId", F.lower(F.trim("owner")).alias("owner"))
    named = materialize(named.distinct())
    owned = named.where("owner <> ''")
    links = owned.join(owned.groupBy("owner").agg(F.min("entityId").alias("first")), "owner")
    labels = component_labels(links.select(F.col("entityId").alias("a"), F.col("first").alias("b")))
    keys = named.select("entityId").distinct().join(labels.withColumnRenamed("node", "entityId"), "entityId", "left")
    grouped = materialize(keys.select("entityId", F.coalesce("label", "entityId").alias("company_id")))
    return grouped.join(grouped.groupBy("company_id").agg(F.count("*").alias("keys")), "company_id").select("entityId", "company_id", "keys")


# ---- jobs over the tables of a data folder -------------------------------------------------------


def delivery_manifest_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the announced and the delivered batches."""
    return manifest_differences(read_table(spark, root, "tech_stats"), read_table(spark, root, "delivery_manifest"))


def count_contradictions_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows whose patent counts contradict each other."""
    return count_contradictions(read_table(spark, root, "tech_stats"))


def company_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Entity keys grouped into companies by shared owner names."""
    return company_groups(read_table(spark, root, "tech_stats"))


# ---- equivalent SQL (DuckDB over the same tables) -------------------------------------------------

DELIVERY_MANIFEST_CHECK_SQL = """
WITH d AS (
  SELECT batch_id, vendor, cutoff, count(*) AS n FROM (SELECT DISTINCT * FROM tech_stats) GROUP BY ALL
), a AS (SELECT DISTINCT * FROM delivery_manifest)
SELECT a.batch_id, a.vendor, a.cutoff, 'never_arrived' AS finding, a.row_count AS announced_rows, 0 AS delivered_rows
FROM a ANTI JOIN d USING (batch_id, vendor, cutoff)
UNION ALL
SELECT d.batch_id, d.vendor, d.cutoff, 'not_announced', NULL, d.n FROM d ANTI JOIN a USING (batch_id, vendor, cutoff)
UNION ALL
SELECT batch_id, vendor, cutoff, 'wrong_count', a.row_count, d.n
FROM a JOIN d USING (batch_id, vendor, cutoff) WHERE a.row_count <> d.n
"""

COUNT_CONTRADICTIONS_SQL = """
SELECT * FROM (
  SELECT cutoff, vendor, entityId, technologyName, batch_id, delivered_at,
         list_filter([
           CASE WHEN environment > totalPatents THEN 'environment' END,
           CASE WHEN environmentWorldClass > environment THEN 'environmentWorldClass' END,
           CASE WHEN totalPatentsInTechnology > environment THEN 'totalPatentsInTechnology' END,
           CASE WHEN NOT isnan(worldClassPatentsInTechnology)
                 AND (worldClassPatentsInTechnology > totalPatentsInTechnology
                      OR worldClassPatentsInTechnology > environmentWorldClass)
                THEN 'worldClassPatentsInTechnology' END
         ], lambda x: x IS NOT NULL) AS parts
  FROM tech_stats
) WHERE len(parts) > 0
"""
