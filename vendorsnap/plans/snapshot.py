"""Wide per-entity snapshots built from long vendor deliveries.

A wide snapshot holds one row per (cutoff, entity) and, for each listed vendor,
the entity's attributes (taken together from its first delivered row) and its
list of technology detail records.  The whole snapshot is one aggregation keyed
by (cutoff, entity): attributes and lists of all vendors come out of the same
shuffle instead of one nest, one dedup and one pivot step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.functions.records import records_to_json, typed_detail
from vendorsnap.operators.reshape import first_row_order
from vendorsnap.sources.tables import read_table
from vendorsnap.spec import DEFAULT_SPEC, SnapshotSpec

DEFAULT_CUTOFF = "2024-12-31"


def as_date(value: str | dt.date) -> dt.date:
    """A cutoff given as a date or as 'YYYY-MM-DD' text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def usable_rows(long_df: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of listed vendors with a key, each exact repeat once.

    The distinct is hashed on every column, so it spreads evenly even when one
    entity holds a large share of all rows, and each map task removes its own
    repeats before the shuffle.
    """
    return long_df.where(
        F.col(spec.vendor_col).isin(*spec.vendors) & F.col(spec.key).isNotNull()
    ).distinct()


def vendor_aggregates(spec: SnapshotSpec = DEFAULT_SPEC, details: bool = True) -> list[Column]:
    """Per listed vendor: its first row's attributes and, optionally, its sorted detail list."""
    attrs = F.struct(*[F.col(a) for a in spec.attributes])
    order = first_row_order(list(spec.attributes))
    out = []
    for i, v in enumerate(spec.vendors):
        is_v = F.col(spec.vendor_col) == F.lit(v)
        out.append(F.min_by(attrs, F.when(is_v, order)).alias(f"_attrs{i}"))
        if details:
            out.append(
                F.when(
                    F.count_if(is_v) > 0, F.sort_array(F.collect_list(F.when(is_v, typed_detail())))
                ).alias(f"_details{i}")
            )
    return out


def wide_columns(spec: SnapshotSpec = DEFAULT_SPEC, details: bool = True) -> list[Column]:
    """Final wide column list from the per-vendor aggregates."""
    cols = []
    for i, v in enumerate(spec.vendors):
        cols += [F.col(f"_attrs{i}")[a].alias(spec.wide_name(a, v)) for a in spec.attributes]
        if details:
            cols.append(F.col(f"_details{i}").alias(spec.wide_name(spec.details_name, v)))
    return cols


def wide_snapshot(long_df: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC, by_range: bool = False) -> DataFrame:
    """One row per (cutoff, entity) with every listed vendor's attributes and detail list.

    A vendor without rows for the entity gives null in all its columns.  Detail
    lists keep non-identical duplicates and are sorted, so the result does not
    depend on arrival order.

    Two aggregations, each combined map-side before its shuffle: exact repeats
    are removed with a shuffle hashed on every column (an entity holding a large
    share of the rows is spread over all tasks for this step), then each task
    builds partial per-entity attributes and lists that the final aggregate
    merges.  An entity's detail list is one output cell, so only that last
    merge happens in one task.

    With `by_range` the second step is partitioned by ranges of (cutoff,
    entity) instead, so each task holds few cutoffs and a table written
    partitioned by cutoff gets about one file per task rather than one per task
    and cutoff.
    """
    rows = usable_rows(long_df, spec)
    if by_range:
        rows = rows.repartitionByRange("cutoff", spec.key)
    grouped = rows.groupBy("cutoff", spec.key).agg(*vendor_aggregates(spec))
    return grouped.select("cutoff", spec.key, *wide_columns(spec))


def at_cutoff(long_df: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Rows of one cutoff; the equality reaches the Parquet scan as a pushed filter."""
    return long_df.where(F.col("cutoff") == F.lit(as_date(cutoff)))


def grid_cutoffs(runs: DataFrame) -> DataFrame:
    """Distinct cutoff dates of a run grid (a small table of bounded size)."""
    return runs.select("cutoff").distinct()


def at_grid_cutoffs(long_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows whose cutoff is a date of the run grid.

    The grid holds one row per (index, month) and does not grow with the
    deliveries, so its dates are broadcast and the filter costs no shuffle.
    """
    return long_df.join(F.broadcast(grid_cutoffs(runs)), "cutoff", "left_semi")


def flatten_details(wide: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per detail record of every vendor list: key, vendor and the five fields."""
    arr = F.array(
        *[
            F.struct(F.lit(v).alias("vendor"), F.col(spec.wide_name(spec.details_name, v)).alias("records"))
            for v in spec.vendors
        ]
    )
    per_vendor = wide.select("cutoff", spec.key, F.inline(arr))
    return per_vendor.select("cutoff", spec.key, "vendor", F.inline("records"))


def details_as_json(wide: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The wide snapshot with each detail list serialised as JSON text ('' for a null list)."""
    cols = []
    for c in wide.columns:
        if c.split("__")[0] == spec.details_name:
            cols.append(F.coalesce(records_to_json(c), F.lit("")).alias(c))
        else:
            cols.append(F.col(c))
    return wide.select(*cols)


# ---- jobs over the tables of a data folder -------------------------------------------------------


def wide_snapshot_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Wide snapshot of one cutoff."""
    return wide_snapshot(at_cutoff(read_table(spark, root, "tech_stats"), cutoff))


def wide_snapshot_history(long_df: DataFrame, runs: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Wide snapshot of every run-grid cutoff in one plan; other cutoffs are ignored."""
    return wide_snapshot(at_grid_cutoffs(long_df, runs), spec, by_range=True)


def write_partitioned_by_cutoff(df: DataFrame, path: str) -> None:
    """Store a table partitioned by cutoff, replacing whole partitions that it writes."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cutoff")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table with the columns and types of `like`, the table that was written; it may hold no rows."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def wide_snapshot_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Wide snapshots of all grid cutoffs, stored as a table partitioned by cutoff and read back."""
    from vendorsnap.session import fresh_dir

    wide = wide_snapshot_history(read_table(spark, root, "tech_stats"), read_table(spark, root, "run_grid"))
    path = out or fresh_dir(spark, "wide_snapshot_history")
    write_partitioned_by_cutoff(wide, path)
    return read_partitioned(spark, path, wide)


def preview_wide_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, n: int = 3) -> DataFrame:
    """The first n rows of one cutoff's wide snapshot in key order; only the rows of these n entities are shuffled."""
    rows = at_cutoff(read_table(spark, root, "tech_stats"), cutoff)
    listed = rows.where(F.col("vendor").isin(*DEFAULT_SPEC.vendors) & F.col("entityId").isNotNull())
    first = listed.select("entityId").distinct().orderBy("entityId").limit(n)
    return wide_snapshot(rows.join(F.broadcast(first), "entityId", "left_semi")).orderBy("entityId")


def sort_details_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """All detail records of one cutoff's snapshot, sorted by entity, then name with blanks last."""
    flat = flatten_details(wide_snapshot_job(spark, root, cutoff)).drop("cutoff")
    name = F.col("technologyName")
    return flat.orderBy(
        F.col("entityId").asc(),
        (name.isNull() | (name == "")).asc(),
        name.asc(),
        F.col("vendor").asc(),
        F.col("technologyCode").asc(),
        F.col("totalPatentsInTechnology").asc(),
        F.col("worldClassPatentsInTechnology").asc(),
        F.col("specialisation").asc(),
    )


def records_to_json_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each non-null detail list of one cutoff's snapshot serialised as one JSON cell."""
    from vendorsnap.operators.reshape import select_attribute

    wide = wide_snapshot_job(spark, root, cutoff)
    stacked = select_attribute(wide, DEFAULT_SPEC.details_name, ["entityId"])
    return stacked.where(F.col(DEFAULT_SPEC.details_name).isNotNull()).select(
        "entityId", "vendor", records_to_json(DEFAULT_SPEC.details_name).alias("json")
    )


def select_attribute_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Detail lists of one cutoff's snapshot stacked into one row per (entity, vendor)."""
    from vendorsnap.operators.reshape import select_attribute

    wide = wide_snapshot_job(spark, root, cutoff)
    stacked = select_attribute(wide, DEFAULT_SPEC.details_name, ["entityId"])
    return stacked.where(F.col(DEFAULT_SPEC.details_name).isNotNull())


def rename_key_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One cutoff's snapshot with its key named like the published extract's key."""
    return wide_snapshot_job(spark, root, cutoff).withColumnRenamed("entityId", "internalId")


def sink_wide_csv(wide: DataFrame, path: str, compression: str = "none") -> None:
    """Write a wide table as one headed CSV folder with detail lists as JSON text.

    Quotes are doubled, nothing is trimmed and missing values are written as ''.
    `compression` is a codec that CSV readers know, such as gzip.
    """
    as_text = details_as_json(wide).select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in wide.columns]
    )
    (
        as_text.write.mode("overwrite")
        .option("header", "true")
        .option("compression", compression)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_wide_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a wide CSV written by `sink_wide_csv` back as text; blanks stay ''."""
    df = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
        .schema(", ".join(f"`{c}` string" for c in columns))
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def sink_wide_csv_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, out: str | None = None) -> DataFrame:
    """Write one cutoff's wide snapshot as a headed CSV file and return the file read back as text."""
    from vendorsnap.session import fresh_dir

    wide = wide_snapshot_job(spark, root, cutoff)
    path = out or fresh_dir(spark, "wide_snapshot_csv")
    sink_wide_csv(wide, path)
    back = read_wide_csv(spark, path, wide.columns)
    return back.withColumn("cutoff", F.col("cutoff").cast("date"))
