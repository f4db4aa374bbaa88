"""Published extract pages: `universe/<index>/<yyyymmdd>/page-<n>.psv`, pipe-delimited.

Every value stays text.  A page names its columns `internalId` and
`attribute@vendor`; pages of one extract may order columns differently or lack
some of them, so columns are always bound by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorsnap.sources.delimited import bind_to_headers, cells, headers_of, malformed_lines, value_of
from vendorsnap.spec import DEFAULT_SPEC, PUBLISHED_ATTRIBUTES, SnapshotSpec

_PATH = r"(?:^|/)universe/([^/]+)/([0-9]{8})/[^/]+$"

# Columns of one parsed extract row, in order.
INGEST_COLUMNS = (
    "file_name",
    "line_no",
    "index_symbol",
    "cutoff",
    "internalId",
    "vendor",
    "owner",
    "totalPatents",
    "environment",
    "environmentWorldClass",
    "technologydetails",
)


def index_of_path(file_name: Column | str) -> Column:
    """Index symbol from an extract page path."""
    return F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name, _PATH, 1)


def cutoff_of_path(file_name: Column | str) -> Column:
    """Cutoff date from the yyyymmdd part of an extract page path (null when not a date)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, _PATH, 2), "yyyyMMdd")


def with_run(df: DataFrame) -> DataFrame:
    """Add index_symbol and cutoff read from file_name."""
    return df.withColumn("index_symbol", index_of_path("file_name")).withColumn(
        "cutoff", cutoff_of_path("file_name")
    )


def split_lines(extract_lines: DataFrame) -> DataFrame:
    """Every line split into its fields once, with index_symbol and cutoff from the path."""
    from vendorsnap.sources.delimited import split_delimited

    return with_run(
        extract_lines.select("file_name", "line_no", "line", split_delimited("line", "|").alias("fields"))
    )


def pages_of(split: DataFrame) -> DataFrame:
    """One row per page of split lines: file_name, index_symbol, cutoff and its header names."""
    return split.where(F.col("line_no") == 0).select("file_name", "index_symbol", "cutoff", F.col("fields").alias("header"))


def bind_split(split: DataFrame, headless: bool = False) -> DataFrame:
    """Data lines of split lines joined with their page's header, with a well_formed flag.

    Lines of a page without a header are left out, or with `headless` kept as not well formed.
    """
    return (
        split.where(F.col("line_no") > 0)
        .join(headers_of(split), "file_name", "left" if headless else "inner")
        .withColumn("well_formed", F.col("header").isNotNull() & (F.size("fields") == F.size("header")))
    )


def bind_pages(extract_lines: DataFrame) -> DataFrame:
    """Data lines split and bound to their page header, with index_symbol and cutoff."""
    return bind_split(split_lines(extract_lines))


def pages(extract_lines: DataFrame) -> DataFrame:
    """One row per page: file_name, index_symbol, cutoff and its header names."""
    from vendorsnap.sources.delimited import split_delimited

    return with_run(
        extract_lines.where(F.col("line_no") == 0).select(
            "file_name", split_delimited("line", "|").alias("header")
        )
    )


def raw_cells(extract_lines: DataFrame) -> DataFrame:
    """One row per (page, well-formed data line, header column) with the value as text."""
    return cells(bind_to_headers(extract_lines, "|"))


def quarantine(extract_lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their page header's."""
    return malformed_lines(bind_to_headers(extract_lines, "|"))


def header_vendors(header: Column | str = "header") -> Column:
    """Vendors that have at least one `attribute@vendor` column in a header."""
    h = F.col(header) if isinstance(header, str) else header
    attrs = F.array(*[F.lit(a) for a in PUBLISHED_ATTRIBUTES])
    named = F.filter(
        h, lambda n: n.contains("@") & F.array_contains(attrs, F.substring_index(n, "@", 1))
    )
    return F.array_distinct(F.transform(named, lambda n: F.substring_index(n, "@", -1)))


def ingest(extract_lines: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One text row per (page, well-formed data line, vendor with a column on that page).

    Attribute values come from the columns named `attribute@vendor`; a column the
    page lacks is null, an empty field is ''.
    """
    return ingest_bound(bind_pages(extract_lines).where("well_formed"), spec)


def ingest_bound(bound: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """`ingest` for data lines that are already split and bound to their headers."""
    per_vendor = bound.select(
        "file_name",
        "line_no",
        "index_symbol",
        "cutoff",
        "header",
        "fields",
        F.explode(header_vendors("header")).alias("vendor"),
    )
    return per_vendor.select(
        "file_name",
        "line_no",
        "index_symbol",
        "cutoff",
        value_of(spec.published_key).alias("internalId"),
        "vendor",
        *[
            value_of(F.concat(F.lit(a + "@"), F.col("vendor"))).alias(a)
            for a in ("owner", "totalPatents", "environment", "environmentWorldClass", spec.details_name)
        ],
    )


def _prefixer(prefix: str):
    return lambda x: F.concat(F.lit(prefix), x)


def expected_header(vendor_items: Column | str, spec: SnapshotSpec = DEFAULT_SPEC) -> Column:
    """Expected page header for a comma-separated vendor list: key, then attribute-major, vendors sorted."""
    v = F.col(vendor_items) if isinstance(vendor_items, str) else vendor_items
    vendors = F.array_sort(F.split(v, ","))
    per_attr = [F.transform(vendors, _prefixer(a + "@")) for a in PUBLISHED_ATTRIBUTES]
    return F.concat(F.array(F.lit(spec.published_key)), *per_attr)
