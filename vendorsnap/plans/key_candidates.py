"""Published members whose key the vendors do not know, and the delivered entities they probably are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.functions.scalars import to_numeric
from vendorsnap.plans.reconcile import split_run_lines
from vendorsnap.session import materialize
from vendorsnap.sources import extract as X
from vendorsnap.sources.tables import listed_vendor_runs, read_table

RUN = ["index_symbol", "cutoff"]


def unmatched_key_candidates(lines: DataFrame, long_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, each published key that no delivered entity has, with the entities that agree on owner and patent total.

    Owners agree regardless of case and outer spaces, and blank ones never do.  Only entities that are not members
    of the run are candidates; `vendors` counts the run's vendors in which both agree.  A key without candidates
    gives one row with a null entityId.  Lines of pages without a key column are left out.
    """
    vendors = materialize(listed_vendor_runs(runs).distinct())
    published = materialize(X.ingest_bound(X.bind_split(split_run_lines(lines, runs)).where("well_formed")).where("internalId is not null"))
    members = published.select(*RUN, "internalId").distinct()
    owner, delivered = F.lower(F.trim("owner")).alias("owner"), long_df.where("entityId is not null")
    # An entity is delivered once per technology; what is compared here is kept once per cutoff and vendor.
    source = materialize(delivered.select("cutoff", "vendor", "entityId", owner, F.col("totalPatents").cast("double").alias("total")).distinct())
    keys = source.select("cutoff", "vendor", F.col("entityId").alias("internalId")).distinct()
    known = members.join(vendors, RUN).join(keys, ["cutoff", "vendor", "internalId"], "left_semi").select(*RUN, "internalId")
    unmatched = materialize(members.join(known, [*RUN, "internalId"], "left_anti"))
    asked = published.join(unmatched, [*RUN, "internalId"], "left_semi").join(vendors, [*RUN, "vendor"], "left_semi")
    asked = asked.select(*RUN, "internalId", "vendor", owner, to_numeric("totalPatents").alias("total")).where("owner <> ''").distinct()
    agreeing = asked.join(source, ["cutoff", "vendor", "owner", "total"]).select(*RUN, "internalId", "entityId", "vendor").distinct()
    free = agreeing.join(members.withColumnRenamed("internalId", "entityId"), [*RUN, "entityId"], "left_anti")
    found = free.groupBy(*RUN, "internalId", "entityId").agg(F.count("*").alias("vendors"))
    return unmatched.join(found, [*RUN, "internalId"], "left").select(*RUN, "internalId", "entityId", F.coalesce("vendors", F.lit(0).cast("long")).alias("vendors"))


def unmatched_key_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    """Unknown published keys of all grid runs with their candidates."""
    return unmatched_key_candidates(read_table(spark, root, "extract_lines"), read_table(spark, root, "tech_stats"), read_table(spark, root, "run_grid"))
