"""Which delivery batch each published record stems from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.functions.records import typed_detail
from vendorsnap.operators.joins import semi_join_checked
from vendorsnap.plans.reconcile import RECORD_KEYS, RUN_KEYS, cell_records, compared_values, numbers_equal, parsed_cells, published_cells, split_run_lines
from vendorsnap.session import materialize
from vendorsnap.sources.extract import bind_split
from vendorsnap.sources.tables import listed_vendor_runs, read_table
from vendorsnap.spec import DEFAULT_SPEC, SnapshotSpec

#: Tolerances that fit into one band of numbers.
BAND_WIDTH = 4
_NULL_BAND = -(1 << 62)


def _place(value: Column, rtol: float, atol: float) -> Column:
    """A scale on which two numbers within max(rtol * the larger one, atol) are at most about 1 apart."""
    size, turn = F.abs(value), atol / rtol
    return F.signum(value) * F.when(size <= turn, size / atol).otherwise((1 + F.log(size / turn)) / rtol)


def band_of(value: Column, rtol: float, atol: float) -> Column:
    """The band of numbers that holds a value; nulls and infinities have bands of their own."""
    return F.coalesce(F.floor(_place(value, rtol, atol) / BAND_WIDTH), F.lit(_NULL_BAND))


def bands_near(value: Column, rtol: float, atol: float) -> Column:
    """The one or two bands that hold all numbers within tolerance of a value."""
    place = _place(value, rtol, atol)
    near = F.array(*[F.coalesce(F.floor((place + step) / BAND_WIDTH), F.lit(_NULL_BAND)) for step in (-1.1, 1.1)])
    return F.array_distinct(near)


def batch_lineage(long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Per run, vendor and batch, how many published records stem from it; batch_id is null for unexplained ones.

    A record stems from the first delivered row (by delivered_at, then batch_id) of its entity, vendor and cutoff
    whose five detail fields equal its own within the tolerances.  Each record of every member counts once; equal
    records, and deliveries of equal values, are added up before the join.  That join is on the text fields and on the
    band of the ratio, so it compares only rows that are close to each other.
    """
    run_vendors = listed_vendor_runs(runs).distinct()
    lines = bind_split(split_run_lines(extract_lines, runs)).where("well_formed")
    values = ["name", "code", "world_class", "total", "ratio"]
    blank = [F.coalesce(c, F.lit("")).alias(c) for c in values[:3]]
    records = cell_records(parsed_cells(published_cells(lines, run_vendors, spec), spec)).select(*RECORD_KEYS, *blank, *values[3:])
    records = materialize(records.groupBy(*RECORD_KEYS, *values).agg(F.count("*").alias("records")))

    entity = ["cutoff", "entityId", "vendor"]
    delivered = semi_join_checked(long_df.withColumnRenamed(spec.key, "entityId").withColumnRenamed(spec.vendor_col, "vendor"), records.select(*entity).distinct(), entity)
    delivered = delivered.select(*entity, F.struct("delivered_at", "batch_id").alias("batch"), typed_detail().alias("d")).select(*entity, "batch", *compared_values("d"))
    first = delivered.groupBy(*entity, *values).agg(F.min("batch").alias("batch"))
    first = first.withColumn("band", F.explode(bands_near(F.col("ratio"), spec.rtol, spec.atol))).withColumnsRenamed({"total": "their_total", "ratio": "their_ratio"})

    texts = [*entity, "name", "code", "world_class", "band"]
    close = [numbers_equal(F.col(c), F.col(f"their_{c}"), spec.rtol, spec.atol) for c in ("total", "ratio")]
    fitting = records.withColumn("band", band_of(F.col("ratio"), spec.rtol, spec.atol)).join(first, texts, "left").withColumn("batch", F.when(close[0] & close[1], F.col("batch")))
    stems = fitting.groupBy(*RECORD_KEYS, *values, "records").agg(F.min("batch")["batch_id"].alias("batch_id"))
    return stems.groupBy(*RUN_KEYS, "vendor", "batch_id").agg(F.sum("records").alias("records"))


def published_batch_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """Published records of all grid runs by the delivery batch that they stem from."""
    return batch_lineage(*(read_table(spark, root, name) for name in ("tech_stats", "extract_lines", "run_grid")))
