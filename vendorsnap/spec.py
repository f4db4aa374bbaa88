"""Names and constants that describe the vendor data and the published extract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The three vendor datasets that make up a snapshot, in sorted order.
LISTED_VENDORS = ("TechTrendEnergyPatent", "TechTrendLithiumBatteries", "TechTrendMetaverse")

# Entity attributes repeated on every long row of one (cutoff, vendor, entity).
ATTRIBUTES = ("owner", "totalPatents", "environment", "environmentWorldClass")

# Attribute names of a published extract column `attribute@vendor`, sorted.
PUBLISHED_ATTRIBUTES = ("environment", "environmentWorldClass", "owner", "technologydetails", "totalPatents")

# Fields of one technology detail record, in record order.
DETAIL_FIELDS = (
    "technologyName",
    "technologyCode",
    "totalPatentsInTechnology",
    "worldClassPatentsInTechnology",
    "specialisation",
)

# Whole-value spellings of a missing detail text in vendor deliveries (compared lower-cased).
NULL_WORDS = ("nan", "none")

# Cell spellings that mean "missing" in the long CSV export (exact, no trimming).
CSV_MISSING_TOKENS = ("", "NA", "nan", "NULL", "None", "null", "N/A")

# Long vendor delivery table.
LONG_SCHEMA = T.StructType(
    [
        T.StructField("cutoff", T.DateType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("entityId", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("totalPatents", T.LongType()),
        T.StructField("environment", T.LongType()),
        T.StructField("environmentWorldClass", T.LongType()),
        T.StructField("technologyName", T.StringType()),
        T.StructField("technologyCode", T.StringType()),
        T.StructField("totalPatentsInTechnology", T.LongType()),
        T.StructField("worldClassPatentsInTechnology", T.DoubleType()),
        T.StructField("specialisation", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)
LONG_COLUMNS = tuple(f.name for f in LONG_SCHEMA.fields)

# Typed detail record of a wide snapshot.
DETAIL_TYPE = T.StructType(
    [
        T.StructField("technologyName", T.StringType()),
        T.StructField("technologyCode", T.StringType()),
        T.StructField("totalPatentsInTechnology", T.LongType()),
        T.StructField("worldClassPatentsInTechnology", T.LongType()),
        T.StructField("specialisation", T.DoubleType()),
    ]
)

# A published detail record: every value is text as written in the extract.
TEXT_DETAIL_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in DETAIL_FIELDS])


@dataclass(frozen=True)
class SnapshotSpec:
    """Describes one family of vendor datasets and its published extract.

    key / published_key: entity key in the long data and in the extract.
    vendors: vendor labels that form the wide snapshot, compared exactly.
    attributes: entity attributes taken from one row per (entity, vendor).
    detail_fields: fields of a technology detail record; the first is the detail key.
    rtol / atol: tolerances for numeric detail fields.
    """

    key: str = "entityId"
    published_key: str = "internalId"
    vendor_col: str = "vendor"
    vendors: tuple[str, ...] = LISTED_VENDORS
    attributes: tuple[str, ...] = ATTRIBUTES
    detail_fields: tuple[str, ...] = DETAIL_FIELDS
    details_name: str = "technologydetails"
    rtol: float = 1e-5
    atol: float = 1e-8

    def wide_name(self, attribute: str, vendor: str) -> str:
        """Column name of an attribute for one vendor in a wide table."""
        return f"{attribute}__{vendor}"

    def published_name(self, attribute: str, vendor: str) -> str:
        """Column name of an attribute for one vendor in a published extract."""
        return f"{attribute}@{vendor}"


DEFAULT_SPEC = SnapshotSpec()
