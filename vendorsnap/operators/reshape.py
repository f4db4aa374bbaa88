"""Reshaping long vendor rows: dedup, nesting, pivoting, renaming and stacking.

Functions take and return DataFrames.  Where one Spark call is the whole
operator (filter, select, distinct) the jobs call it directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorsnap.functions.records import raw_detail
from vendorsnap.spec import DEFAULT_SPEC, SnapshotSpec


def first_row_order(columns: list[str] | tuple[str, ...]) -> Column:
    """Ordering struct: delivered_at, batch_id, then the given columns (ascending, nulls first)."""
    return F.struct(F.col("delivered_at"), F.col("batch_id"), *[F.col(c) for c in columns])


def dedup_first(long_df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep the first whole row per key by arrival (delivered_at, batch_id, then every other column).

    The minimum of one struct that holds each other column once keeps the row intact,
    so attributes are never mixed from different rows, and nulls of the kept row stay.
    It is an ordinary partial aggregate: each map task keeps one row per key before the
    shuffle, so a key holding many rows costs no more than any other.
    """
    keys = keys or ["cutoff", "vendor", "entityId"]
    rest = [c for c in long_df.columns if c not in keys and c not in ("delivered_at", "batch_id")]
    kept = long_df.where(F.col("entityId").isNotNull()).groupBy(*keys).agg(F.min(first_row_order(rest)).alias("row"))
    return kept.select(*[F.col(c) if c in keys else F.col("row")[c].alias(c) for c in long_df.columns])


def first_totals(long_df: DataFrame) -> DataFrame:
    """Owner and patent total of the rows that `dedup_first` keeps; no other attribute is read or shuffled.

    Rows that arrived together are told apart by these two first, so the others cannot change them.
    """
    return dedup_first(long_df.select("cutoff", "vendor", "entityId", "owner", "totalPatents", "batch_id", "delivered_at"))


def pivot_first(
    kept: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC, attributes: tuple[str, ...] | None = None
) -> DataFrame:
    """Pivot one row per (cutoff, vendor, entity) into one row per (cutoff, entity).

    Every listed vendor gets its `attribute__vendor` columns even when it has no
    rows; unlisted vendors and null keys are dropped before pivoting.
    """
    attributes = attributes or spec.attributes
    rows = kept.where(F.col(spec.vendor_col).isin(*spec.vendors) & F.col(spec.key).isNotNull())
    pivoted = (
        rows.groupBy("cutoff", spec.key)
        .pivot(spec.vendor_col, list(spec.vendors))
        .agg(F.first(F.struct(*[F.col(a) for a in attributes])))
    )
    return pivoted.select(
        "cutoff",
        spec.key,
        *[F.col(f"`{v}`")[a].alias(spec.wide_name(a, v)) for v in spec.vendors for a in attributes],
    )


def nest_records(
    long_df: DataFrame, keys: list[str] | None = None, record: Column | None = None, name: str = "records"
) -> DataFrame:
    """Collect each group's rows into one list of records, duplicates kept, sorted ascending.

    Null-key groups are dropped.  Sorting the list makes it independent of
    arrival order.  The list of one group is built in one task, which is the
    price of the nested output shape.
    """
    keys = keys or ["cutoff", "vendor", "entityId"]
    record = record if record is not None else raw_detail()
    return (
        long_df.where(F.col("entityId").isNotNull())
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(record)).alias(name))
        .withColumn("n_records", F.size(name).cast("bigint"))
    )


def namespace_columns(df: DataFrame, vendor: str, keys: tuple[str, ...] = ("entityId",)) -> DataFrame:
    """Rename every non-key column to `column__vendor` in one projection."""
    return df.select(
        *[F.col(c) if c in keys else F.col(c).alias(f"{c}__{vendor}") for c in df.columns]
    )


def tag_vendor(df: DataFrame, label: str, name: str = "vendor") -> DataFrame:
    """Prepend a constant vendor column."""
    return df.select(F.lit(label).alias(name), "*")


def number_occurrences(
    df: DataFrame, keys: list[str], order_by: list[Column | str], name: str = "occurrence"
) -> DataFrame:
    """Number rows 1, 2, ... within each key group in the given order.

    The window is partitioned by the full key, never global, so rows of one key
    are numbered in one task while different keys spread over all tasks.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def select_attribute(wide: DataFrame, attribute: str, keys: list[str], sep: str = "__") -> DataFrame:
    """Stack the `attribute<sep>vendor` columns of a wide table into (keys..., vendor, attribute) rows."""
    cols = [c for c in wide.columns if c.split(sep)[0] == attribute and sep in c]
    stacked = wide.unpivot(keys, cols, "column", attribute)
    return stacked.select(
        *keys, F.substring_index("column", sep, -1).alias("vendor"), attribute
    )
