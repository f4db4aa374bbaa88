"""Corrected extracts: published pages rebuilt from the vendor deliveries for their own members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.operators.joins import semi_join_checked
from vendorsnap.plans.reconcile import RUN_KEYS, split_run_lines
from vendorsnap.plans.snapshot import wide_snapshot
from vendorsnap.session import fresh_dir
from vendorsnap.sources.extract import bind_split, expected_header, header_vendors, value_of
from vendorsnap.sources.files import read_line_files
from vendorsnap.sources.pages import PAGE_MEMBERS, write_pages
from vendorsnap.sources.tables import read_table
from vendorsnap.spec import DEFAULT_SPEC, SnapshotSpec

REPUBLISHED_COLUMNS = [*RUN_KEYS, "internalId", "vendor", "owner", "totalPatents", "environment", "environmentWorldClass", "technologydetails"]


def run_members(extract_lines: DataFrame, runs: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """(index_symbol, cutoff, internalId): each member once that a well-formed line of a run's pages names."""
    bound = bind_split(split_run_lines(extract_lines, runs)).where("well_formed").where(F.size(header_vendors("header")) > 0)
    return bound.select(*RUN_KEYS, value_of(spec.published_key).alias("internalId")).where("internalId is not null").distinct()


def corrected_members(long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Each member of a run with what the vendors delivered for it at the run's cutoff.

    Gives index_symbol, cutoff, vendor_items, internalId and `values`, a map from each of the run's vendors to
    its attributes and detail list; they are null where the vendor has no rows.  Published values take no part.
    Only deliveries of members are aggregated, so an entity in no index costs nothing beyond its scan.
    """
    members = run_members(extract_lines, runs, spec)
    keys = members.select("cutoff", F.col("internalId").alias(spec.key)).distinct()
    wide = wide_snapshot(semi_join_checked(long_df, keys, ["cutoff", spec.key]), spec).withColumnRenamed(spec.key, "internalId")
    names = [*spec.attributes, spec.details_name]
    held = F.create_map(*[x for v in spec.vendors for x in (F.lit(v), F.struct(*[F.col(spec.wide_name(a, v)).alias(a) for a in names]))])
    found = members.join(wide.select("cutoff", "internalId", held.alias("held")), ["cutoff", "internalId"], "left")
    # The run grid has one row per index and month and does not grow with the data.
    grid = F.broadcast(runs.select(*RUN_KEYS, "vendor_items").distinct())
    vendors = F.split("vendor_items", ",")
    return found.join(grid, RUN_KEYS).select(*RUN_KEYS, "vendor_items", "internalId", F.map_from_arrays(vendors, F.transform(vendors, lambda v: F.col("held")[v])).alias("values"))


def published_text(name: str, value: Column, spec: SnapshotSpec = DEFAULT_SPEC) -> Column:
    """An attribute as an extract writes it: blank for null, detail lists as JSON records whose values are text."""
    if name != spec.details_name:
        return value.cast("string")
    as_text = F.transform(value, lambda d: F.struct(*[F.coalesce(d[f].cast("string"), F.lit("")).alias(f) for f in spec.detail_fields]))
    return F.when(F.size(value) > 0, F.to_json(as_text))


def page_members(members: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """index_symbol, cutoff, header and fields of each member of `corrected_members`, in the column order of an extract."""
    header = expected_header("vendor_items", spec)
    text = lambda name, column: published_text(name, F.col("values")[F.substring_index(column, "@", -1)][name], spec)
    names = [*spec.attributes, spec.details_name]
    field = lambda column: F.coalesce(*[F.when(F.substring_index(column, "@", 1) == name, text(name, column)) for name in names])
    fields = F.concat(F.array("internalId"), F.transform(F.slice(header, F.lit(2), F.size(header) - 1), field))
    return members.select(*RUN_KEYS, header.alias("header"), fields.alias("fields"))


def republish_extracts(
    spark: SparkSession, folder: str, long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame,
    spec: SnapshotSpec = DEFAULT_SPEC, members_per_page: int = PAGE_MEMBERS,
) -> DataFrame:
    """Write corrected pages of every run that has an extract below `folder`, and return their values per member and vendor.

    The values are stored once in `<folder>/members`, from which both the pages and the result are read.
    """
    corrected = corrected_members(long_df, extract_lines, runs, spec)
    corrected.write.parquet(f"{folder}/members")
    stored = spark.read.schema(corrected.schema).parquet(f"{folder}/members")
    write_pages(page_members(stored, spec), folder, members_per_page)
    return stored.select(*RUN_KEYS, "internalId", F.explode("values").alias("vendor", "found")).select(*RUN_KEYS, "internalId", "vendor", "found.*").select(*REPUBLISHED_COLUMNS)


def republished_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the corrected pages below `folder`, as every job over extract pages takes them."""
    return read_line_files(spark, f"{folder}/universe/*/*/*.psv")


def republish_extracts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Corrected pages of all grid runs, written below the shared folder, and their values."""
    tables = (read_table(spark, root, name) for name in ("tech_stats", "extract_lines", "run_grid"))
    return republish_extracts(spark, out or fresh_dir(spark, "republished"), *tables)
