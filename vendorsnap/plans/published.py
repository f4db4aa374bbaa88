"""Jobs over the published extract pages: ingest, parsing, schema and coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorsnap.functions.records import parse_records
from vendorsnap.functions.scalars import normalize_quotes, numeric_or_original, to_numeric
from vendorsnap.plans.snapshot import as_date, read_partitioned
from vendorsnap.session import fresh_dir, materialize
from vendorsnap.sources import extract as X
from vendorsnap.sources.tables import listed_vendor_runs, read_table
from vendorsnap.spec import DEFAULT_SPEC, LISTED_VENDORS, PUBLISHED_ATTRIBUTES

# Lines of a run that one task writes, about.
BUCKET_LINES = 200_000
DEFAULT_INDEX = "XMV1"
DEFAULT_CUTOFF = "2024-12-31"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extract_lines")


def run_lines(lines: DataFrame, index: str, cutoff: str) -> DataFrame:
    """Lines of one run's pages; the path condition reaches the Parquet scan."""
    c = as_date(cutoff)
    return lines.where(F.col("file_name").contains(f"universe/{index}/{c.strftime('%Y%m%d')}/"))


# ---- ingest --------------------------------------------------------------------------------------


def in_run_buckets(rows: DataFrame, lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Deal rows so that one task writes about `bucket_lines` lines of a run: few files for small runs, many tasks for large ones."""
    run = ["index_symbol", "cutoff"]
    sizes = lines.groupBy(*run).agg(F.ceil(F.count("*") / bucket_lines).alias("buckets"))
    bucket = F.pmod(F.xxhash64("file_name", "line_no"), F.coalesce("buckets", F.lit(1)))
    return rows.join(sizes, run, "left").withColumn("bucket", bucket).repartition(*run, "bucket").select(*rows.columns)


def extract_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every page; store rows partitioned by index and cutoff and malformed lines in a quarantine."""
    from vendorsnap.sources.delimited import malformed_lines

    path = out or fresh_dir(spark, "extract_ingest")
    # Lines are split once and stored; rows and quarantine both read that copy.
    split = materialize(X.split_lines(_lines(spark, root)))
    bound = X.bind_split(split, headless=True)
    rows = in_run_buckets(X.ingest_bound(bound.where("well_formed")), split)
    rows = rows.select(*X.INGEST_COLUMNS)
    rows.write.mode("overwrite").partitionBy("index_symbol", "cutoff").parquet(f"{path}/rows")
    malformed_lines(bound).write.mode("overwrite").parquet(f"{path}/quarantine")
    return read_partitioned(spark, f"{path}/rows", rows)


def scan_extract_raw_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every cell of every well-formed data line bound to its header name; wrong field counts reported."""
    lines = _lines(spark, root)
    path = out or fresh_dir(spark, "extract_raw")
    X.quarantine(lines).write.mode("overwrite").parquet(f"{path}/wrong_field_count")
    return X.raw_cells(lines)


def scan_published(
    lines: DataFrame, runs: DataFrame, index: str, start: str, end: str, vendors: list[str] | None = None, strict: bool = False
) -> DataFrame:
    """Ingested rows of one index over a date range for a vendor list, and whether each requested run was there.

    A run without a page gives one row with `fetched` false; with `strict` any such run raises instead.  Identical
    lines of a run count once.  Only the requested index's pages are read (a pushed-down path condition), and pages
    outside the date range are dropped before parsing.
    """
    d1, d2 = as_date(start), as_date(end)
    run = ["index_symbol", "cutoff"]
    requested = runs.where((F.col("index_symbol") == index) & F.col("cutoff").between(F.lit(d1), F.lit(d2)))
    mine = lines.where(F.col("file_name").startswith(f"universe/{index}/"))
    mine = X.with_run(mine).where(F.col("cutoff").between(F.lit(d1), F.lit(d2))).drop(*run)
    split = X.split_lines(mine)
    missing = requested.select(*run).distinct().join(X.pages_of(split).select(*run).distinct(), run, "left_anti")
    if strict and (absent := sorted((r.index_symbol, r.cutoff.isoformat()) for r in missing.collect())):
        raise LookupError("no published extract for run(s): " + ", ".join(map("/".join, absent)))
    distinct_lines = X.bind_split(split).where("well_formed").groupBy(*run, "header", "fields", "line").agg(
        F.min("file_name").alias("file_name"), F.min("line_no").alias("line_no")
    )
    if vendors is None:
        wanted = listed_vendor_runs(requested).select(*run, "vendor")
    else:
        wanted = requested.select(*run, F.explode(F.array(*map(F.lit, vendors))).alias("vendor"))
    rows = X.ingest_bound(distinct_lines).join(F.broadcast(wanted.distinct()), [*run, "vendor"], "left_semi")
    return rows.withColumn("fetched", F.lit(True)).unionByName(missing.withColumn("fetched", F.lit(False)), allowMissingColumns=True).select(
        *run, "fetched", "internalId", "vendor", "owner", "totalPatents", "environment", "environmentWorldClass", "technologydetails",
    )


def scan_published_job(
    spark: SparkSession, root: str, index: str = DEFAULT_INDEX, start: str = "2021-01-01", end: str = DEFAULT_CUTOFF,
    vendors: list[str] | None = None, strict: bool = False,
) -> DataFrame:
    """Published rows of one index over a date range, with a row for each run that has no extract."""
    return scan_published(_lines(spark, root), read_table(spark, root, "run_grid"), index, start, end, vendors, strict)


# ---- detail cells --------------------------------------------------------------------------------


def detail_cells(lines: DataFrame) -> DataFrame:
    """Every technologydetails field that exists on its page: file_name, line_no, vendor, internalId, cell."""
    return X.ingest(lines).where(F.col("technologydetails").isNotNull()).select(
        "file_name", "line_no", "index_symbol", "cutoff", "vendor", "internalId",
        F.col("technologydetails").alias("cell"),
    )


def parse_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Every published detail cell parsed into text records, with an ok flag."""
    cells = detail_cells(_lines(spark, root)).withColumn("p", parse_records("cell"))
    return cells.select("file_name", "line_no", "vendor", F.col("p.records").alias("records"), F.col("p.ok").alias("ok"))


def explode_records_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every cleanly parsed published detail list."""
    cells = detail_cells(_lines(spark, root)).withColumn("p", parse_records("cell")).where("p.ok")
    return cells.select("index_symbol", "cutoff", "internalId", "vendor", F.inline("p.records"))


def detail_parse_errors(lines: DataFrame) -> DataFrame:
    """Published detail cells that are malformed or carry unknown or missing fields, with the raw text."""
    cells = detail_cells(lines).where(F.trim("cell") != "").withColumn("p", parse_records("cell"))
    return cells.where(~F.col("p.ok")).select(
        "file_name", "line_no", "vendor", "internalId", F.col("p.reason").alias("reason"), "cell"
    )


def detail_parse_errors_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bad detail cells, written to a quarantine table and read back."""
    path = out or fresh_dir(spark, "detail_quarantine")
    detail_parse_errors(_lines(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def normalize_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """Published detail cells with single quotes replaced by double quotes, as an old parser needed."""
    cells = detail_cells(_lines(spark, root)).where(F.col("cell") != "")
    return cells.select("file_name", "line_no", "vendor", normalize_quotes("cell").alias("normalized"))


def _wide_values(lines: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    rows = X.ingest(lines)
    arr = F.array(*[F.col(a) for a in attributes])
    return rows.select(F.explode(arr).alias("text")).where(F.col("text").isNotNull()).distinct()


def to_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct published count text with its numeric value, or null when it is not a number."""
    values = _wide_values(_lines(spark, root), ("totalPatents", "environment", "environmentWorldClass"))
    return values.select("text", to_numeric("text").alias("number"))


def numeric_or_original_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct published attribute text as a number, or kept as text when it is not one."""
    values = _wide_values(_lines(spark, root), ("totalPatents", "environment", "environmentWorldClass", "owner"))
    return values.select("text", numeric_or_original("text").alias("v")).select("text", "v.number", "v.original")


# ---- shape and coverage --------------------------------------------------------------------------


def ensure_columns_job(spark: SparkSession, root: str, index: str = DEFAULT_INDEX, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each data line of one run with the full attribute-by-vendor column set; absent columns are ''."""
    bound = X.bind_pages(run_lines(_lines(spark, root), index, cutoff)).where("well_formed")
    cols = [
        F.coalesce(X.value_of(DEFAULT_SPEC.published_name(a, v)), F.lit("")).alias(f"{a}__{v}")
        for a in PUBLISHED_ATTRIBUTES
        for v in LISTED_VENDORS
    ]
    return bound.select("file_name", "line_no", X.value_of(DEFAULT_SPEC.published_key).alias("internalId"), *cols)


def extract_schema_drift(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages whose header misses expected columns, has unexpected ones or orders shared ones differently."""
    per_index = runs.groupBy("index_symbol").agg(F.min("vendor_items").alias("vendor_items"))
    p = X.pages(lines).join(F.broadcast(per_index), "index_symbol")
    expected = X.expected_header("vendor_items")
    missing = F.array_sort(F.array_except(expected, F.col("header")))
    extra = F.array_sort(F.array_except(F.col("header"), expected))
    in_header = F.filter(F.col("header"), lambda n: F.array_contains(expected, n))
    in_expected = F.filter(expected, lambda n: F.array_contains(F.col("header"), n))
    reordered = F.array_distinct(in_header) != F.array_distinct(in_expected)
    out = p.select(
        "file_name", "index_symbol", "cutoff", missing.alias("missing"), extra.alias("extra"), reordered.alias("reordered")
    )
    return out.where((F.size("missing") > 0) | (F.size("extra") > 0) | F.col("reordered"))


def extract_schema_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose header lacks expected columns, has unexpected ones or reorders them."""
    return extract_schema_drift(_lines(spark, root), read_table(spark, root, "run_grid"))


def extract_coverage(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Grid runs without any page, and extracts whose (index, date) is not a grid run."""
    files = X.with_run(lines.select("file_name").distinct())
    have = files.groupBy("index_symbol", "cutoff").agg(F.countDistinct("file_name").alias("pages"))
    grid = runs.select("index_symbol", "cutoff").distinct()
    no_extract = grid.join(have, ["index_symbol", "cutoff"], "left_anti").select(
        "index_symbol", "cutoff", F.lit("no_extract").alias("finding"), F.lit(0).cast("bigint").alias("pages")
    )
    not_in_grid = have.join(grid, ["index_symbol", "cutoff"], "left_anti").select(
        "index_symbol", "cutoff", F.lit("not_in_grid").alias("finding"), F.col("pages").cast("bigint")
    )
    return no_extract.unionByName(not_in_grid)


def extract_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Grid runs without an extract, and extracts whose run is not in the grid."""
    return extract_coverage(_lines(spark, root), read_table(spark, root, "run_grid"))


def membership_changes(lines: DataFrame) -> DataFrame:
    """Members joining and leaving each index between consecutive published cutoffs."""
    split = X.split_lines(lines)
    members = X.bind_split(split).select(
        "index_symbol", "cutoff", X.value_of(DEFAULT_SPEC.published_key).alias("internalId")
    ).distinct()
    # Published cutoffs per index: a small table (one row per extract).
    cutoffs = X.pages_of(split).select("index_symbol", "cutoff").distinct()
    w = Window.partitionBy("index_symbol").orderBy("cutoff")
    steps = cutoffs.withColumn("previous_cutoff", F.lag("cutoff").over(w)).where(F.col("previous_cutoff").isNotNull())
    # Members of each cutoff and of its predecessor, stacked with a flag and grouped once.
    now = members.join(steps, ["index_symbol", "cutoff"]).select(
        "index_symbol", "cutoff", "previous_cutoff", "internalId", F.lit(1).alias("is_now"), F.lit(0).alias("was")
    )
    before = members.select("index_symbol", F.col("cutoff").alias("previous_cutoff"), "internalId").join(
        steps, ["index_symbol", "previous_cutoff"]
    ).select("index_symbol", "cutoff", "previous_cutoff", "internalId", F.lit(0).alias("is_now"), F.lit(1).alias("was"))
    both = now.unionByName(before).groupBy("index_symbol", "cutoff", "previous_cutoff", "internalId").agg(
        F.max("is_now").alias("is_now"), F.max("was").alias("was")
    )
    counts = both.groupBy("index_symbol", "cutoff", "previous_cutoff").agg(
        F.count_if((F.col("is_now") == 1) & (F.col("was") == 0)).alias("joined"),
        F.count_if((F.col("is_now") == 0) & (F.col("was") == 1)).alias("left"),
        F.count_if(F.col("is_now") == 1).alias("members"),
    )
    return steps.join(counts, ["index_symbol", "cutoff", "previous_cutoff"], "left").select(
        "index_symbol", "cutoff", "previous_cutoff",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("joined", "left", "members")],
    )


def membership_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Members joining and leaving each index between consecutive published cutoffs."""
    return membership_changes(_lines(spark, root))


def published_duplicates(lines: DataFrame) -> DataFrame:
    """Members published on more than one data line of a run, with the number of distinct line texts."""
    members = X.bind_pages(lines).select(
        "index_symbol", "cutoff", X.value_of(DEFAULT_SPEC.published_key).alias("internalId"), "line"
    )
    g = members.groupBy("index_symbol", "cutoff", "internalId").agg(
        F.count("*").alias("lines"), F.countDistinct("line").alias("variants")
    )
    return g.where(F.col("lines") > 1).select(
        F.lit("published").alias("kind"),
        F.concat_ws("/", "index_symbol", F.col("cutoff").cast("string")).alias("scope"),
        F.col("internalId").alias("key"),
        "lines",
        F.col("variants").cast("bigint"),
    )


def duplicate_key_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys that repeat where they should be unique, in the extracts and in the deliveries."""
    from vendorsnap.operators.quality import source_duplicates

    return published_duplicates(_lines(spark, root)).unionByName(source_duplicates(read_table(spark, root, "tech_stats")))


def key_coverage(lines: DataFrame, long_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with an extract and run vendor: keys on both sides, published only and source only.

    The grid runs' lines are split once and stored; pages and member rows both
    come from that copy.
    """
    from vendorsnap.plans.reconcile import split_run_lines

    split = split_run_lines(lines, runs)
    rows = X.ingest_bound(X.bind_split(split).where("well_formed"))
    has_data = (F.coalesce(F.col("technologydetails"), F.lit("")) != "") | (F.coalesce(F.col("totalPatents"), F.lit("")) != "")
    run_vendors = listed_vendor_runs(runs)
    with_extract = run_vendors.join(X.pages_of(split).select("index_symbol", "cutoff").distinct(), ["index_symbol", "cutoff"], "left_semi")
    pub = rows.where(has_data).select("index_symbol", "cutoff", "vendor", F.col("internalId").alias("key")).distinct()
    pub = pub.join(F.broadcast(with_extract), ["index_symbol", "cutoff", "vendor"], "left_semi")
    src_rows = long_df.where(F.col("entityId").isNotNull()).select("cutoff", "vendor", F.col("entityId").alias("key"))
    src_rows = src_rows.join(F.broadcast(with_extract.select("cutoff", "vendor").distinct()), ["cutoff", "vendor"], "left_semi").distinct()
    # Delivered keys are counted once per cutoff and vendor, however many indices share them;
    # what a run does not share with them is delivered only.
    src = materialize(src_rows)
    delivered = src.groupBy("cutoff", "vendor").agg(F.count("*").alias("delivered"))
    matched = pub.join(src.withColumn("known", F.lit(True)), ["cutoff", "vendor", "key"], "left")
    counts = matched.groupBy("index_symbol", "cutoff", "vendor").agg(
        F.count("known").alias("both"), F.count_if(F.col("known").isNull()).alias("published_only")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return with_extract.join(counts, ["index_symbol", "cutoff", "vendor"], "left").join(delivered, ["cutoff", "vendor"], "left").select(
        "index_symbol", "cutoff", "vendor", count("both").alias("both"), count("published_only").alias("published_only"),
        (count("delivered") - count("both")).alias("source_only"),
    )


def key_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per run and vendor, entity keys published and delivered, published only, delivered only."""
    return key_coverage(_lines(spark, root), read_table(spark, root, "tech_stats"), read_table(spark, root, "run_grid"))


def date_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Each run's cutoff as the yyyymmdd integer that keys the vendor table function."""
    from vendorsnap.functions.scalars import date_key

    return read_table(spark, root, "run_grid").select("index_symbol", "cutoff", date_key("cutoff").alias("date_key"))




# ---- equivalent SQL (DuckDB over the same tables) -------------------------------------------------

DATE_KEY_SQL = """
SELECT index_symbol, cutoff,
       CAST(year(cutoff) * 10000 + month(cutoff) * 100 + day(cutoff) AS INTEGER) AS date_key
FROM run_grid
"""

EXTRACT_COVERAGE_SQL = """
WITH files AS (
  SELECT DISTINCT file_name,
         regexp_extract(file_name, '(?:^|/)universe/([^/]+)/([0-9]{8})/[^/]+$', 1) AS index_symbol,
         CAST(strptime(regexp_extract(file_name, '(?:^|/)universe/([^/]+)/([0-9]{8})/[^/]+$', 2), '%Y%m%d') AS DATE) AS cutoff
  FROM extract_lines
), have AS (
  SELECT index_symbol, cutoff, count(DISTINCT file_name) AS pages FROM files GROUP BY index_symbol, cutoff
)
SELECT g.index_symbol, g.cutoff, 'no_extract' AS finding, CAST(0 AS BIGINT) AS pages
FROM (SELECT DISTINCT index_symbol, cutoff FROM run_grid) g
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.index_symbol = g.index_symbol AND h.cutoff = g.cutoff)
UNION ALL
SELECT h.index_symbol, h.cutoff, 'not_in_grid', h.pages
FROM have h
WHERE NOT EXISTS (SELECT 1 FROM run_grid g WHERE h.index_symbol = g.index_symbol AND h.cutoff = g.cutoff)
"""
