"""What the current deliveries say about technologies, indexes and the vendors themselves.

All jobs but `vendor_disagreements` start from the latest delivered row per cutoff, vendor, entity and technology, so
repeated rows and rows that a later delivery replaced count for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorsnap.operators.joins import BROADCAST_KEY_LIMIT, broadcast_checked
from vendorsnap.operators.reshape import first_totals
from vendorsnap.plans.incremental import GRAIN, latest_per_grain
from vendorsnap.plans.reconcile import split_run_lines
from vendorsnap.plans.snapshot import at_grid_cutoffs
from vendorsnap.session import materialize
from vendorsnap.sources import extract as X
from vendorsnap.sources.tables import listed_vendor_runs, read_table
from vendorsnap.spec import LISTED_VENDORS

RUN = ["index_symbol", "cutoff"]


def _current(long_df: DataFrame) -> DataFrame:
    return latest_per_grain(long_df.where(F.col("entityId").isNotNull()))


def _share(part: Column | str, whole: Column | str) -> Column:
    """A quotient, null where the divisor is zero or either side is missing."""
    part, whole = (F.col(c) if isinstance(c, str) else c for c in (part, whole))
    return F.when(whole != 0, part / whole)


def count_spikes(long_df: DataFrame, factor: float = 1.5) -> DataFrame:
    """Patent counts that are more than `factor` times both neighbours, or less than both by that factor.

    Neighbours are the previous and next delivered cutoff of the same vendor, entity and technology, however far
    apart; the first and last of such a series are no spikes.  Rows without a technology or a count are left out.
    A series has one row per cutoff, so the window's groups stay small even for an entity with very many technologies.
    """
    if not factor >= 1:
        raise ValueError("the factor must be at least 1")
    series = Window.partitionBy("vendor", "entityId", "technologyName").orderBy("cutoff")
    patents = F.col("totalPatentsInTechnology")
    # A replaced row may hold the only count of its key, so counts are checked after the latest rows are found.
    rows = _current(long_df.where(F.col("technologyName").isNotNull())).where(patents.isNotNull()).select(
        "vendor", "entityId", "technologyName", "cutoff", patents.alias("patents"),
        F.lag(patents).over(series).alias("previous_patents"), F.lead(patents).over(series).alias("next_patents"),
        "batch_id", "delivered_at",
    )
    above = (F.col("patents") > factor * F.col("previous_patents")) & (F.col("patents") > factor * F.col("next_patents"))
    below = (F.col("previous_patents") > factor * F.col("patents")) & (F.col("next_patents") > factor * F.col("patents"))
    return rows.where(above | below)


def technology_trend(long_df: DataFrame, runs: DataFrame, vendors: tuple[str, ...] = LISTED_VENDORS) -> DataFrame:
    """Per vendor, technology and grid cutoff: active entities, patents, world-class patents and growth over a year.

    The year before is the latest cutoff in the same calendar month of the previous year.  Growth is a quotient, 1
    for unchanged.  Missing values add nothing, and a sum without any value is null.
    """
    current = _current(at_grid_cutoffs(long_df.where(F.col("vendor").isin(*vendors)), runs))
    world_class = F.col("worldClassPatentsInTechnology")
    # The latest rows hold each entity once per technology.
    sums = current.groupBy("vendor", "technologyName", "cutoff").agg(
        F.count("*").alias("entities"),
        F.sum("totalPatentsInTechnology").alias("patents"),
        F.sum(F.when(~F.isnan(world_class), world_class)).alias("world_class"),
    )
    month = F.year("cutoff") * 12 + F.month("cutoff")
    year_before = Window.partitionBy("vendor", "technologyName").orderBy("month").rangeBetween(-12, -12)
    with_before = sums.withColumn("month", month).withColumn("patents_year_before", F.max_by("patents", "cutoff").over(year_before))
    return with_before.drop("month").withColumn("growth", _share("patents", "patents_year_before"))


def index_exposure(long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Which technologies the members of each published index lean towards, next to all companies of a vendor.

    One row per run, vendor of the run and technology in which a member is active.  `specialisation` is the
    technology's share of the members' patents divided by its share of all patents of the vendor.  Missing counts
    are zero; a quotient by zero is null.  Runs without an extract give no row.

    The deliveries are read once: each row counts for all companies and for every index it is a member of.
    """
    lines = X.bind_split(split_run_lines(extract_lines, runs)).where("well_formed")
    members = X.ingest_bound(lines).where("internalId is not null").select("cutoff", F.col("internalId").alias("entityId"), "index_symbol")
    members = materialize(members.groupBy("cutoff", "entityId").agg(F.collect_set("index_symbol").alias("indexes")))
    run_vendors = materialize(listed_vendor_runs(runs).distinct())

    wanted = long_df.join(F.broadcast(run_vendors.select("cutoff", "vendor").distinct()), ["cutoff", "vendor"], "left_semi")
    current = _current(wanted).select(*GRAIN, F.coalesce("totalPatentsInTechnology", F.lit(0)).alias("patents"))
    placed = current.join(broadcast_checked(members, BROADCAST_KEY_LIMIT), ["cutoff", "entityId"], "left")
    # The null index stands for all companies.
    everyone = F.array(F.lit(None).cast("string"))
    counted = placed.withColumn("index_symbol", F.explode(F.concat(everyone, F.coalesce("indexes", F.array().cast("array<string>")))))
    sums = materialize(counted.groupBy(*RUN, "vendor", "technologyName").agg(F.count("*").alias("members"), F.sum("patents").alias("patents")))

    of_all = sums.where("index_symbol is null").select("cutoff", "vendor", F.col("technologyName").alias("technology"), F.col("patents").alias("all_patents"))
    of_members = sums.where("index_symbol is not null").withColumnRenamed("patents", "member_patents").join(F.broadcast(run_vendors), [*RUN, "vendor"], "left_semi")
    totals = of_members.groupBy(*RUN, "vendor").agg(F.sum("member_patents").alias("member_total"))
    all_totals = of_all.groupBy("cutoff", "vendor").agg(F.sum("all_patents").alias("all_total"))
    same = (of_members["cutoff"] == of_all["cutoff"]) & (of_members["vendor"] == of_all["vendor"]) & of_members["technologyName"].eqNullSafe(of_all["technology"])
    both = of_members.join(of_all, same).drop(of_all["cutoff"], of_all["vendor"], of_all["technology"])
    shares = both.join(totals, [*RUN, "vendor"]).join(all_totals, ["cutoff", "vendor"]).select(
        *RUN, "vendor", "technologyName", "members", "member_patents", "all_patents",
        _share("member_patents", "member_total").alias("member_share"), _share("all_patents", "all_total").alias("universe_share"),
    )
    return shares.withColumn("specialisation", _share("member_share", "universe_share"))


def vendor_disagreements(long_df: DataFrame, vendors: tuple[str, ...] = LISTED_VENDORS) -> DataFrame:
    """Entities for which vendors deliver different owners or patent totals at the same cutoff.

    Both describe the company and not a vendor's theme, so they should agree.  The first delivered row of each vendor
    counts.  Owners compare regardless of case and outer spaces; missing values and blank owners contradict nothing.
    `variants` counts the different values and `vendor_values` lists them as delivered, by vendor.
    """
    total = F.col("totalPatents").cast("string")
    value = lambda attribute, given, compared: F.struct(F.lit(attribute).alias("attribute"), given.alias("value"), compared.alias("compared"))
    values = F.array(value("owner", F.col("owner"), F.lower(F.trim("owner"))), value("totalPatents", total, total))
    kept = first_totals(long_df.where(F.col("vendor").isin(*vendors)))
    rows = kept.select("cutoff", "entityId", "vendor", F.inline(values)).where("compared <> ''")
    found = rows.groupBy("cutoff", "entityId", "attribute").agg(
        F.size(F.collect_set("compared")).cast("long").alias("variants"),
        F.array_sort(F.collect_list(F.struct("vendor", "value"))).alias("vendor_values"),
    )
    return found.where("variants > 1")


# ---- jobs over the tables of a data folder -------------------------------------------------------


def count_spikes_job(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """Patent counts that leave their level for one cutoff only."""
    return count_spikes(read_table(spark, root, "tech_stats"), factor)


def technology_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Every technology's entities and patents from cutoff to cutoff."""
    return technology_trend(read_table(spark, root, "tech_stats"), read_table(spark, root, "run_grid"))


def index_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    """Technologies that the members of each published index lean towards."""
    return index_exposure(*(read_table(spark, root, name) for name in ("tech_stats", "extract_lines", "run_grid")))


def vendor_disagreements_job(spark: SparkSession, root: str) -> DataFrame:
    """Entities on whose owner or patent total the vendors contradict each other."""
    return vendor_disagreements(read_table(spark, root, "tech_stats"))


# ---- equivalent SQL (DuckDB over the same tables) -------------------------------------------------

_LISTED_SQL = ", ".join(f"'{v}'" for v in LISTED_VENDORS)

CURRENT_ROWS_SQL = """
SELECT * FROM tech_stats WHERE entityId IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY cutoff, vendor, entityId, technologyName
  ORDER BY delivered_at DESC, batch_id DESC, owner DESC NULLS LAST, totalPatents DESC NULLS LAST,
           environment DESC NULLS LAST, environmentWorldClass DESC NULLS LAST, technologyCode DESC NULLS LAST,
           totalPatentsInTechnology DESC NULLS LAST, worldClassPatentsInTechnology DESC NULLS LAST, specialisation DESC NULLS LAST
) = 1
"""

COUNT_SPIKES_SQL = f"""
WITH latest AS ({CURRENT_ROWS_SQL}), series AS (
  SELECT vendor, entityId, technologyName, cutoff, totalPatentsInTechnology AS patents,
         lag(totalPatentsInTechnology) OVER w AS previous_patents, lead(totalPatentsInTechnology) OVER w AS next_patents,
         batch_id, delivered_at
  FROM latest WHERE technologyName IS NOT NULL AND totalPatentsInTechnology IS NOT NULL
  WINDOW w AS (PARTITION BY vendor, entityId, technologyName ORDER BY cutoff)
)
SELECT * FROM series
WHERE previous_patents IS NOT NULL AND next_patents IS NOT NULL
  AND (patents > 1.5 * greatest(previous_patents, next_patents) OR least(previous_patents, next_patents) > 1.5 * patents)
"""

TECHNOLOGY_TREND_SQL = f"""
WITH latest AS ({CURRENT_ROWS_SQL}), sums AS (
  SELECT vendor, technologyName, cutoff, count(DISTINCT entityId) AS entities, sum(totalPatentsInTechnology)::BIGINT AS patents,
         sum(worldClassPatentsInTechnology) FILTER (NOT isnan(worldClassPatentsInTechnology)) AS world_class
  FROM latest WHERE vendor IN ({_LISTED_SQL}) AND cutoff IN (SELECT cutoff FROM run_grid) GROUP BY ALL
), months AS (
  SELECT vendor, technologyName, patents, date_trunc('month', cutoff) + INTERVAL 1 YEAR AS month FROM sums
  QUALIFY row_number() OVER (PARTITION BY vendor, technologyName, date_trunc('month', cutoff) ORDER BY cutoff DESC) = 1
)
SELECT s.*, m.patents AS patents_year_before, s.patents / nullif(m.patents, 0) AS growth
FROM sums s LEFT JOIN months m
  ON s.vendor = m.vendor AND s.technologyName IS NOT DISTINCT FROM m.technologyName AND date_trunc('month', s.cutoff) = m.month
"""

VENDOR_DISAGREEMENTS_SQL = f"""
WITH kept AS (
  SELECT * FROM tech_stats WHERE entityId IS NOT NULL AND vendor IN ({_LISTED_SQL})
  QUALIFY row_number() OVER (
    PARTITION BY cutoff, vendor, entityId
    ORDER BY delivered_at, batch_id, owner NULLS FIRST, totalPatents NULLS FIRST
  ) = 1
), given AS (
  SELECT cutoff, entityId, vendor, 'owner' AS attribute, owner AS value, lower(trim(owner, ' ')) AS compared FROM kept
  UNION ALL
  SELECT cutoff, entityId, vendor, 'totalPatents', totalPatents::VARCHAR, totalPatents::VARCHAR FROM kept
)
SELECT cutoff, entityId, attribute, count(DISTINCT compared) AS variants,
       list({{'vendor': vendor, 'value': value}} ORDER BY vendor) AS vendor_values
FROM given WHERE compared <> '' GROUP BY ALL HAVING count(DISTINCT compared) > 1
"""
