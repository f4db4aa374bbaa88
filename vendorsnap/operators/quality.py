"""Data-quality reports over the long vendor deliveries.

Each report is a single aggregation (or a filter) over the deliveries, so Spark
aggregates partially in every map task before shuffling: an entity that holds a
large share of all rows is reduced to one partial row per task and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorsnap.functions.scalars import delivered_late, utc_date
from vendorsnap.operators.reshape import dedup_first, first_totals
from vendorsnap.plans.snapshot import at_grid_cutoffs, grid_cutoffs
from vendorsnap.sources.tables import read_table
from vendorsnap.spec import DEFAULT_SPEC, LISTED_VENDORS

TEXT_COLUMNS = ("entityId", "owner", "technologyName", "technologyCode")
DOUBLE_COLUMNS = ("worldClassPatentsInTechnology", "specialisation")
PROFILED_COLUMNS = (
    "entityId",
    "owner",
    "totalPatents",
    "environment",
    "environmentWorldClass",
    "technologyName",
    "technologyCode",
    "totalPatentsInTechnology",
    "worldClassPatentsInTechnology",
    "specialisation",
)
# Text values that stand for a missing value (compared lower-cased).
NULL_LIKE_TEXT = ("nan", "none", "null", "")


def null_profile(long_df: DataFrame) -> DataFrame:
    """Nulls, NaN and null-like text per (cutoff, vendor, column), from one aggregation."""
    aggs = [F.count("*").alias("rows")]
    for c in PROFILED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        nans = F.count_if(F.isnan(c)) if c in DOUBLE_COLUMNS else F.lit(0).cast("bigint")
        aggs.append(nans.alias(f"{c}__nans"))
        tokens = F.count_if(F.lower(c).isin(*NULL_LIKE_TEXT)) if c in TEXT_COLUMNS else F.lit(0).cast("bigint")
        aggs.append(tokens.alias(f"{c}__tokens"))
    wide = long_df.groupBy("cutoff", "vendor").agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__nans").alias("nans"),
                F.col(f"{c}__tokens").alias("tokens"),
            )
            for c in PROFILED_COLUMNS
        ]
    )
    return wide.select("cutoff", "vendor", "rows", F.inline(per_column)).select(
        "cutoff", "vendor", "column", "rows", "nulls", "nans", "tokens"
    )


def owner_conflicts(long_df: DataFrame) -> DataFrame:
    """Entities delivered with more than one owner spelling (null counted) in one (cutoff, vendor)."""
    g = long_df.where(F.col("entityId").isNotNull()).groupBy("cutoff", "vendor", "entityId").agg(
        F.sort_array(F.collect_set("owner")).alias("spellings"),
        F.max(F.col("owner").isNull()).alias("has_null"),
    )
    owners = F.when(
        F.col("has_null"), F.concat(F.array(F.lit(None).cast("string")), F.col("spellings"))
    ).otherwise(F.col("spellings"))
    return g.select("cutoff", "vendor", "entityId", owners.alias("owners")).where(F.size("owners") >= 2)


def restatements(long_df: DataFrame) -> DataFrame:
    """Grains delivered in two or more versions, with first and last arrival and totals.

    Two aggregates, each combined map-side: the first reduces every grain to its
    distinct versions (with their arrival range) before shuffling, so the second,
    per grain, shuffles only a few rows per grain.  This replaces a count-distinct,
    which Spark would plan by duplicating rows.
    """
    grain = ["cutoff", "vendor", "entityId", "technologyName"]
    version = [
        "owner", "totalPatents", "environment", "environmentWorldClass", "technologyCode",
        "totalPatentsInTechnology", "worldClassPatentsInTechnology", "specialisation",
    ]
    order = F.struct("delivered_at", "batch_id", "totalPatentsInTechnology")
    rows = long_df.where(F.col("entityId").isNotNull())
    per_version = rows.groupBy(*grain, *version).agg(
        F.min("delivered_at").alias("first_at"),
        F.max("delivered_at").alias("last_at"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
    )
    g = per_version.groupBy(*grain).agg(
        F.count("*").alias("versions"),
        F.min("first_at").alias("first_delivered_at"),
        F.max("last_at").alias("last_delivered_at"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return g.where(F.col("versions") >= 2).select(
        *grain, F.col("versions").cast("bigint"), "first_delivered_at", "last_delivered_at",
        F.col("first.totalPatentsInTechnology").alias("first_total"),
        F.col("last.totalPatentsInTechnology").alias("last_total"),
    )


def late_deliveries(long_df: DataFrame, days: int = 5) -> DataFrame:
    """Rows that landed `days` or more days after their cutoff, with the lag in days."""
    return long_df.where(delivered_late("cutoff", "delivered_at", days)).select(
        "cutoff", "vendor", "entityId", "technologyName", "batch_id", "delivered_at",
        F.datediff(utc_date("delivered_at"), F.col("cutoff")).cast("int").alias("lag_days"),
    )


def stray_cutoffs(long_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows whose cutoff is not a run-grid date, counted per (cutoff, vendor)."""
    stray = long_df.join(F.broadcast(grid_cutoffs(runs)), "cutoff", "left_anti")
    return stray.groupBy("cutoff", "vendor").agg(
        F.count("*").alias("rows"), F.countDistinct("entityId").alias("entities")
    )


def unlisted_vendor_rows(long_df: DataFrame, vendors: tuple[str, ...] = LISTED_VENDORS) -> DataFrame:
    """Rows of vendor labels outside the listed datasets, per (vendor, cutoff)."""
    return (
        long_df.where(~F.col("vendor").isin(*vendors))
        .groupBy("vendor", "cutoff")
        .agg(F.count("*").alias("rows"), F.countDistinct("entityId").alias("entities"))
    )


def vendor_overlap_matrix(long_df: DataFrame, vendors: tuple[str, ...] = LISTED_VENDORS) -> DataFrame:
    """Per cutoff, how many entities each combination of listed vendors covers."""
    sets = (
        long_df.where(F.col("vendor").isin(*vendors) & F.col("entityId").isNotNull())
        .groupBy("cutoff", "entityId")
        .agg(F.array_sort(F.collect_set("vendor")).alias("vendors"))
    )
    return sets.groupBy("cutoff", "vendors").agg(F.count("*").alias("entities"))


def approx_entity_coverage(long_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct entities per (cutoff, vendor) estimated with HyperLogLog++ (relative error `rsd`)."""
    return long_df.groupBy("cutoff", "vendor").agg(
        F.approx_count_distinct("entityId", rsd).cast("bigint").alias("entities"),
        F.count("*").alias("rows"),
    )


def attribute_history(long_df: DataFrame, runs: DataFrame, vendors: tuple[str, ...] = LISTED_VENDORS) -> DataFrame:
    """Each entity's total patents per vendor and grid cutoff, with the change since its previous cutoff."""
    kept = first_totals(at_grid_cutoffs(long_df.where(F.col("vendor").isin(*vendors)), runs))
    w = Window.partitionBy("vendor", "entityId").orderBy("cutoff")
    return kept.select(
        "vendor",
        "entityId",
        "cutoff",
        "totalPatents",
        F.lag("cutoff").over(w).alias("previous_cutoff"),
        (F.col("totalPatents") - F.lag("totalPatents").over(w)).alias("change"),
    )


def distinct_rows(long_df: DataFrame) -> DataFrame:
    """Distinct entity attribute rows per (cutoff, vendor, entity); conflicting rows all stay."""
    return long_df.select(
        "cutoff", "vendor", "entityId", "owner", "totalPatents", "environment", "environmentWorldClass"
    ).distinct()


def source_duplicates(long_df: DataFrame) -> DataFrame:
    """Grains (cutoff, vendor, entity, technology) delivered more than once, with distinct row counts.

    Counted per distinct row, then per grain; both aggregates combine map-side.
    """
    grain = ["cutoff", "vendor", "entityId", "technologyName"]
    rows = long_df.where(F.col("entityId").isNotNull())
    per_row = rows.groupBy(*long_df.columns).agg(F.count("*").alias("n"))
    g = per_row.groupBy(*grain).agg(F.sum("n").alias("lines"), F.count("*").alias("variants"))
    return g.where(F.col("lines") > 1).select(
        F.lit("source").alias("kind"),
        F.concat_ws("/", F.col("cutoff").cast("string"), "vendor", F.coalesce("technologyName", F.lit(""))).alias("scope"),
        F.col("entityId").alias("key"),
        F.col("lines").cast("bigint"),
        F.col("variants").cast("bigint"),
    )


# ---- jobs over the tables of a data folder -------------------------------------------------------


def _long(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tech_stats")


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, NaN and null-like text per cutoff, vendor and column of the deliveries."""
    return null_profile(_long(spark, root))


def owner_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Entities delivered with more than one owner spelling by one vendor at one cutoff."""
    return owner_conflicts(_long(spark, root))


def restatements_job(spark: SparkSession, root: str) -> DataFrame:
    """Grains delivered in more than one version, with first and last arrival and totals."""
    return restatements(_long(spark, root))


def late_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows that landed five or more days after their cutoff, with the lag in days."""
    return late_deliveries(_long(spark, root))


def stray_cutoffs_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose cutoff is not a run-grid date, counted per cutoff and vendor."""
    return stray_cutoffs(_long(spark, root), read_table(spark, root, "run_grid"))


def unlisted_vendor_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of vendor labels outside the listed datasets, per label and cutoff."""
    return unlisted_vendor_rows(_long(spark, root))


def vendor_overlap_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cutoff, how many entities each combination of listed vendors covers."""
    return vendor_overlap_matrix(_long(spark, root))


def approx_entity_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct entities and exact rows per cutoff and vendor."""
    return approx_entity_coverage(_long(spark, root))


def attribute_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's total patents per vendor over the grid cutoffs, with the change since the last one."""
    return attribute_history(_long(spark, root), read_table(spark, root, "run_grid"))


def distinct_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entity attribute rows per cutoff and vendor; conflicting rows all stay."""
    return distinct_rows(_long(spark, root))


def dedup_first_job(spark: SparkSession, root: str) -> DataFrame:
    """The first delivered whole row per cutoff, vendor and entity."""
    return dedup_first(_long(spark, root))


def pivot_first_job(spark: SparkSession, root: str, cutoff: str = "2024-12-31") -> DataFrame:
    """First rows at a cutoff pivoted into one row per entity with attribute__vendor columns."""
    from vendorsnap.operators.reshape import pivot_first
    from vendorsnap.plans.snapshot import at_cutoff

    rows = at_cutoff(_long(spark, root), cutoff).where(F.col("vendor").isin(*DEFAULT_SPEC.vendors))
    return pivot_first(dedup_first(rows))


def nest_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Each cutoff, vendor and entity's raw technology rows as one sorted list."""
    from vendorsnap.operators.reshape import nest_records

    return nest_records(_long(spark, root))


def number_occurrences_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing a cutoff, vendor, entity and technology numbered in field order."""
    from vendorsnap.operators.reshape import number_occurrences

    cols = ["cutoff", "vendor", "entityId", "technologyName", "technologyCode", "totalPatentsInTechnology",
            "worldClassPatentsInTechnology", "specialisation", "delivered_at", "batch_id"]
    rows = _long(spark, root).where(F.col("entityId").isNotNull()).select(*cols)
    return number_occurrences(
        rows,
        ["cutoff", "vendor", "entityId", "technologyName"],
        [F.col(c).asc_nulls_first() for c in cols[4:]],
    ).withColumn("occurrence", F.col("occurrence").cast("int"))


def union_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the listed vendors, each distinct row once (one scan, one hashed distinct)."""
    return _long(spark, root).where(F.col("vendor").isin(*LISTED_VENDORS)).distinct()


def filter_vendor_job(spark: SparkSession, root: str, vendor: str = "TechTrendLithiumBatteries") -> DataFrame:
    """All rows of one vendor dataset, matched exactly."""
    return _long(spark, root).where(F.col("vendor") == F.lit(vendor))


def project_detail_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """The technology detail columns of every delivery row, with its keys."""
    return _long(spark, root).select(
        "cutoff", "vendor", "entityId", "technologyName", "technologyCode",
        "totalPatentsInTechnology", "worldClassPatentsInTechnology", "specialisation",
    )


def stringify_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Every detail value of the delivery rows rendered as text."""
    from vendorsnap.functions.scalars import double_text, int_or_blank

    return _long(spark, root).where(F.col("entityId").isNotNull()).select(
        "cutoff", "vendor", "entityId", "technologyName", "technologyCode",
        F.col("totalPatentsInTechnology").cast("string").alias("totalPatentsInTechnology"),
        int_or_blank("worldClassPatentsInTechnology").alias("worldClassPatentsInTechnology"),
        double_text("specialisation").alias("specialisation"),
    )


def blank_null_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct technology name and code with nan/none spellings blanked."""
    from vendorsnap.functions.scalars import blank_null_tokens

    df = _long(spark, root)
    values = df.select(F.col("technologyName").alias("value")).unionByName(
        df.select(F.col("technologyCode").alias("value"))
    ).where(F.col("value").isNotNull()).distinct()
    return values.select("value", blank_null_tokens("value").alias("cleaned"))


def fill_blank_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct owner with missing turned into empty text."""
    from vendorsnap.functions.scalars import fill_blank

    return _long(spark, root).select("owner").distinct().select("owner", fill_blank("owner").alias("filled"))


def int_or_blank_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct world-class count as integer text, or empty text when unusable."""
    from vendorsnap.functions.scalars import int_or_blank

    values = _long(spark, root).select(F.col("worldClassPatentsInTechnology").alias("value")).distinct()
    return values.select("value", int_or_blank("value").alias("text"))


# ---- equivalent SQL (DuckDB over the same tables) -------------------------------------------------

_LISTED_SQL = ", ".join(f"'{v}'" for v in LISTED_VENDORS)

FILTER_VENDOR_SQL = "SELECT * FROM tech_stats WHERE vendor = 'TechTrendLithiumBatteries'"

PROJECT_DETAIL_COLUMNS_SQL = """
SELECT cutoff, vendor, entityId, technologyName, technologyCode, totalPatentsInTechnology,
       worldClassPatentsInTechnology, specialisation
FROM tech_stats
"""

DISTINCT_ROWS_SQL = """
SELECT DISTINCT cutoff, vendor, entityId, owner, totalPatents, environment, environmentWorldClass
FROM tech_stats
"""

UNION_DISTINCT_SQL = f"SELECT DISTINCT * FROM tech_stats WHERE vendor IN ({_LISTED_SQL})"

LATE_DELIVERIES_SQL = """
SELECT cutoff, vendor, entityId, technologyName, batch_id, delivered_at,
       CAST(date_diff('day', cutoff, CAST(delivered_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days
FROM tech_stats
WHERE epoch(delivered_at) >= epoch(CAST(cutoff AS TIMESTAMP)) + 5 * 86400
"""

STRAY_CUTOFFS_SQL = """
SELECT cutoff, vendor, count(*) AS rows, count(DISTINCT entityId) AS entities
FROM tech_stats
WHERE cutoff NOT IN (SELECT cutoff FROM run_grid)
GROUP BY cutoff, vendor
"""

UNLISTED_VENDOR_ROWS_SQL = f"""
SELECT vendor, cutoff, count(*) AS rows, count(DISTINCT entityId) AS entities
FROM tech_stats
WHERE vendor NOT IN ({_LISTED_SQL})
GROUP BY vendor, cutoff
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT cutoff, vendor, '{c}' AS "column", count(*) AS rows,
       count(*) - count({c}) AS nulls,
       {f'count(*) FILTER (WHERE isnan({c}))' if c in DOUBLE_COLUMNS else 'CAST(0 AS BIGINT)'} AS nans,
       {f"count(*) FILTER (WHERE lower({c}) IN ('nan', 'none', 'null', ''))" if c in TEXT_COLUMNS else 'CAST(0 AS BIGINT)'} AS tokens
FROM tech_stats GROUP BY cutoff, vendor"""
    for c in PROFILED_COLUMNS
)

OWNER_CONFLICTS_SQL = """
SELECT cutoff, vendor, entityId, list_sort(list(DISTINCT owner), 'ASC', 'NULLS FIRST') AS owners
FROM tech_stats
WHERE entityId IS NOT NULL
GROUP BY cutoff, vendor, entityId
HAVING count(DISTINCT owner) + max(CASE WHEN owner IS NULL THEN 1 ELSE 0 END) >= 2
"""

RESTATEMENTS_SQL = """
WITH g AS (
  SELECT *,
         row_number() OVER (PARTITION BY cutoff, vendor, entityId, technologyName
                            ORDER BY delivered_at, batch_id, totalPatentsInTechnology NULLS FIRST) AS first_rank,
         row_number() OVER (PARTITION BY cutoff, vendor, entityId, technologyName
                            ORDER BY delivered_at DESC, batch_id DESC, totalPatentsInTechnology DESC NULLS LAST) AS last_rank
  FROM tech_stats WHERE entityId IS NOT NULL
)
SELECT cutoff, vendor, entityId, technologyName,
       count(DISTINCT {'o': owner, 'tp': totalPatents, 'e': environment, 'ew': environmentWorldClass,
                       'c': technologyCode, 't': totalPatentsInTechnology,
                       'w': worldClassPatentsInTechnology, 's': specialisation}) AS versions,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       max(CASE WHEN first_rank = 1 THEN totalPatentsInTechnology END) AS first_total,
       max(CASE WHEN last_rank = 1 THEN totalPatentsInTechnology END) AS last_total
FROM g
GROUP BY cutoff, vendor, entityId, technologyName
HAVING versions >= 2
"""

VENDOR_OVERLAP_MATRIX_SQL = f"""
SELECT cutoff, vendors, count(*) AS entities
FROM (
  SELECT cutoff, entityId, list_sort(list(DISTINCT vendor)) AS vendors
  FROM tech_stats
  WHERE vendor IN ({_LISTED_SQL}) AND entityId IS NOT NULL
  GROUP BY cutoff, entityId
)
GROUP BY cutoff, vendors
"""

_FIRST_ROW_ORDER_SQL = (
    "delivered_at, batch_id, owner NULLS FIRST, totalPatents NULLS FIRST, environment NULLS FIRST, "
    "environmentWorldClass NULLS FIRST, technologyName NULLS FIRST, technologyCode NULLS FIRST, "
    "totalPatentsInTechnology NULLS FIRST, worldClassPatentsInTechnology NULLS FIRST, specialisation NULLS FIRST"
)

DEDUP_FIRST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cutoff, vendor, entityId ORDER BY {_FIRST_ROW_ORDER_SQL}) AS rn
  FROM tech_stats WHERE entityId IS NOT NULL
) WHERE rn = 1
"""

NUMBER_OCCURRENCES_SQL = """
SELECT cutoff, vendor, entityId, technologyName, technologyCode, totalPatentsInTechnology,
       worldClassPatentsInTechnology, specialisation, delivered_at, batch_id,
       CAST(row_number() OVER (
         PARTITION BY cutoff, vendor, entityId, technologyName
         ORDER BY technologyCode NULLS FIRST, totalPatentsInTechnology NULLS FIRST,
                  worldClassPatentsInTechnology NULLS FIRST, specialisation NULLS FIRST,
                  delivered_at NULLS FIRST, batch_id NULLS FIRST) AS INTEGER) AS occurrence
FROM tech_stats WHERE entityId IS NOT NULL
"""

INT_OR_BLANK_SQL = """
SELECT value,
       CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN ''
            ELSE CAST(CAST(trunc(value) AS BIGINT) AS VARCHAR) END AS text
FROM (SELECT DISTINCT worldClassPatentsInTechnology AS value FROM tech_stats)
"""

BLANK_NULL_TOKENS_SQL = """
SELECT value, CASE WHEN lower(value) IN ('nan', 'none') THEN '' ELSE value END AS cleaned
FROM (SELECT technologyName AS value FROM tech_stats UNION SELECT technologyCode FROM tech_stats)
WHERE value IS NOT NULL
"""

FILL_BLANK_SQL = "SELECT owner, coalesce(owner, '') AS filled FROM (SELECT DISTINCT owner FROM tech_stats)"

ATTRIBUTE_HISTORY_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cutoff, vendor, entityId ORDER BY {_FIRST_ROW_ORDER_SQL}) AS rn
    FROM tech_stats
    WHERE entityId IS NOT NULL AND vendor IN ({_LISTED_SQL}) AND cutoff IN (SELECT cutoff FROM run_grid)
  ) WHERE rn = 1
)
SELECT vendor, entityId, cutoff, totalPatents,
       lag(cutoff) OVER w AS previous_cutoff,
       totalPatents - lag(totalPatents) OVER w AS change
FROM kept
WINDOW w AS (PARTITION BY vendor, entityId ORDER BY cutoff)
"""


def vendor_coverage_changes(long_df: DataFrame, vendors: tuple[str, ...] = LISTED_VENDORS) -> DataFrame:
    """Entities each listed vendor started or stopped delivering between its consecutive delivered cutoffs.

    The vendor's cutoffs form a small table (one row per vendor and month), so
    numbering them needs no large window.  Entities of a cutoff and of the
    previous one are stacked with a flag and grouped once.
    """
    rows = long_df.where(F.col("vendor").isin(*vendors) & F.col("entityId").isNotNull())
    entities = rows.select("vendor", "cutoff", "entityId").distinct()
    w = Window.partitionBy("vendor").orderBy("cutoff")
    steps = (
        rows.select("vendor", "cutoff").distinct()
        .withColumn("previous_cutoff", F.lag("cutoff").over(w))
        .where(F.col("previous_cutoff").isNotNull())
    )
    now = entities.join(steps, ["vendor", "cutoff"]).select(
        "vendor", "cutoff", "previous_cutoff", "entityId", F.lit(1).alias("is_now"), F.lit(0).alias("was")
    )
    before = entities.withColumnRenamed("cutoff", "previous_cutoff").join(steps, ["vendor", "previous_cutoff"]).select(
        "vendor", "cutoff", "previous_cutoff", "entityId", F.lit(0).alias("is_now"), F.lit(1).alias("was")
    )
    both = now.unionByName(before).groupBy("vendor", "cutoff", "previous_cutoff", "entityId").agg(
        F.max("is_now").alias("is_now"), F.max("was").alias("was")
    )
    counts = both.groupBy("vendor", "cutoff", "previous_cutoff").agg(
        F.count_if((F.col("is_now") == 1) & (F.col("was") == 0)).alias("started"),
        F.count_if((F.col("is_now") == 0) & (F.col("was") == 1)).alias("stopped"),
        F.count_if(F.col("is_now") == 1).alias("entities"),
    )
    return steps.join(counts, ["vendor", "cutoff", "previous_cutoff"], "left").select(
        "vendor", "cutoff", "previous_cutoff",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("started", "stopped", "entities")],
    )


def batch_summary(long_df: DataFrame) -> DataFrame:
    """What each delivery batch brought: rows, cutoffs, vendors, entities and its landing window."""
    # A batch has few cutoffs and vendors, so they are collected; one distinct count needs no copies of the rows.
    return long_df.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.size(F.collect_set("cutoff")).alias("cutoffs"),
        F.size(F.collect_set("vendor")).alias("vendors"),
        F.countDistinct("entityId").alias("entities"),
        F.min("cutoff").alias("first_cutoff"),
        F.max("cutoff").alias("last_cutoff"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    ).select(
        "batch_id", "rows", *[F.col(c).cast("bigint").alias(c) for c in ("cutoffs", "vendors", "entities")],
        "first_cutoff", "last_cutoff", "first_delivered_at", "last_delivered_at",
    )


def vendor_coverage_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Entities each listed vendor started and stopped delivering between its cutoffs."""
    return vendor_coverage_changes(_long(spark, root))


def batch_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery batch brought and when it landed."""
    return batch_summary(_long(spark, root))


VENDOR_COVERAGE_CHANGES_SQL = f"""
WITH ent AS (
  SELECT DISTINCT vendor, cutoff, entityId FROM tech_stats
  WHERE vendor IN ({_LISTED_SQL}) AND entityId IS NOT NULL
), steps AS (
  SELECT vendor, cutoff, lag(cutoff) OVER (PARTITION BY vendor ORDER BY cutoff) AS previous_cutoff
  FROM (SELECT DISTINCT vendor, cutoff FROM ent)
)
SELECT s.vendor, s.cutoff, s.previous_cutoff,
       (SELECT count(*) FROM ent a WHERE a.vendor = s.vendor AND a.cutoff = s.cutoff
          AND NOT EXISTS (SELECT 1 FROM ent b WHERE b.vendor = s.vendor AND b.cutoff = s.previous_cutoff AND b.entityId = a.entityId)) AS started,
       (SELECT count(*) FROM ent b WHERE b.vendor = s.vendor AND b.cutoff = s.previous_cutoff
          AND NOT EXISTS (SELECT 1 FROM ent a WHERE a.vendor = s.vendor AND a.cutoff = s.cutoff AND a.entityId = b.entityId)) AS stopped,
       (SELECT count(*) FROM ent a WHERE a.vendor = s.vendor AND a.cutoff = s.cutoff) AS entities
FROM steps s WHERE s.previous_cutoff IS NOT NULL
"""

BATCH_SUMMARY_SQL = """
SELECT batch_id, count(*) AS rows, count(DISTINCT cutoff) AS cutoffs, count(DISTINCT vendor) AS vendors,
       count(DISTINCT entityId) AS entities, min(cutoff) AS first_cutoff, max(cutoff) AS last_cutoff,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM tech_stats GROUP BY batch_id
"""
