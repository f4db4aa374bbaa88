"""Reconciling published extracts with the vendor deliveries, record by record.

All runs of a grid are handled by one plan keyed by (index_symbol, cutoff):

1. Published side: extract pages are split and bound to their headers, identical
   member lines of a run are kept once, and every `technologydetails@vendor` cell
   of the run's vendors is parsed.  Cells that do not parse are set aside as bad
   cells; the others are flattened into one row per record.
2. Shared entities: published keys that also have listed-vendor rows at the
   cutoff.  Deliveries are semi-joined to the published keys before any other
   work, so entities that are in no index (however many rows they hold) never
   reach a later shuffle.
3. Source side: the shared entities' distinct delivery rows, converted the way
   the wide snapshot stores them.
4. Pairing: records of equal (run, entity, vendor, technologyName) are numbered
   on each side in the order of their other fields and full-outer-joined on
   that number; each pair is then classified.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorsnap.functions.records import parse_records, typed_detail
from vendorsnap.functions.scalars import is_finite, to_numeric
from vendorsnap.operators.joins import semi_join_checked
from vendorsnap.plans.snapshot import as_date
from vendorsnap.sources.extract import bind_split, expected_header, header_vendors, pages_of, value_of
from vendorsnap.sources.tables import listed_vendor_runs, read_table
from vendorsnap.spec import DEFAULT_SPEC, SnapshotSpec

# Runs whose paths are sent to the scan as conditions of their own.
PUSHED_PATHS = 100
# Tasks that write the findings of one cutoff.
FINDING_BUCKETS = 16
STATUSES = ("match", "mismatch", "only_source", "only_published")
DEFAULT_INDEX = "XMV1"
DEFAULT_CUTOFF = "2024-12-31"

# Detail fields in ascending name order, as findings list them.
_FIELD_ORDER = (
    "specialisation",
    "technologyCode",
    "technologyName",
    "totalPatentsInTechnology",
    "worldClassPatentsInTechnology",
)

RUN_KEYS = ["index_symbol", "cutoff"]
RECORD_KEYS = ["index_symbol", "cutoff", "entityId", "vendor"]


class Reconciliation(NamedTuple):
    """The intermediate tables of one reconciliation plan."""

    runs: DataFrame  # index_symbol, cutoff, vendor_items
    run_vendors: DataFrame  # index_symbol, cutoff, vendor
    pages: DataFrame  # file_name, index_symbol, cutoff, header (grid runs only)
    lines: DataFrame  # well-formed member lines of grid runs, every repeat
    published: DataFrame  # one row per distinct member line and run vendor
    shared: DataFrame  # index_symbol, cutoff, entityId
    cells: DataFrame  # parsed detail cells of shared entities
    published_records: DataFrame
    source_records: DataFrame


def _runs_semi(df: DataFrame, runs: DataFrame) -> DataFrame:
    # The run grid has one row per (index, cutoff) and does not grow with the data.
    return df.join(F.broadcast(runs.select(*RUN_KEYS).distinct()), RUN_KEYS, "left_semi")


def split_run_lines(extract_lines: DataFrame, runs: DataFrame, materialized: bool = True) -> DataFrame:
    """Lines of the grid runs' pages split into fields once, with index_symbol and cutoff.

    Published extracts are small next to the deliveries (one line per index
    member and run), and a reconciliation reads them several times, so the split
    lines are stored once in the shared checkpoint folder.
    """
    from vendorsnap.session import materialize
    from vendorsnap.sources.extract import split_lines

    split = _runs_semi(split_lines(extract_lines), runs)
    return materialize(split) if materialized else split


def inputs_of_runs(long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deliveries and extract lines that the runs need; the cutoffs and paths reach the Parquet scans."""
    keys = sorted((r.index_symbol, r.cutoff) for r in runs.select(*RUN_KEYS).distinct().collect())
    paths = [f"{index}/{cutoff:%Y%m%d}" for index, cutoff in keys]
    if len(paths) <= PUSHED_PATHS:
        wanted = reduce(or_, (F.col("file_name").contains(f"universe/{path}/") for path in paths), F.lit(False))
    else:
        # So many conditions would make a very deep expression; one look-up finds the same lines.
        wanted = F.regexp_extract("file_name", r"universe/([^/]+/[0-9]{8})/", 1).isin(paths)
    return long_df.where(F.col("cutoff").isin(sorted({c for _, c in keys}))), extract_lines.where(wanted)


def published_cells(lines: DataFrame, run_vendors: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per member line and run vendor with its published values; identical lines of a run count once."""
    return (
        lines.select(*RUN_KEYS, "header", "fields", "line").distinct()
        .select(*RUN_KEYS, "header", "fields", F.explode(header_vendors("header")).alias("vendor"))
        .join(F.broadcast(run_vendors), RUN_KEYS + ["vendor"])
        .select(
            *RUN_KEYS,
            value_of(spec.published_key).alias("entityId"),
            "vendor",
            *[
                value_of(F.concat(F.lit(a + "@"), F.col("vendor"))).alias(a)
                for a in ("owner", "totalPatents", "environment", "environmentWorldClass", spec.details_name)
            ],
        )
    )


def parsed_cells(published: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Published detail cells with their parsed records; `bad` ones do not parse or come from an absent column."""
    return (
        published.select(*RECORD_KEYS, F.col(spec.details_name).alias("cell"))
        .withColumn("parsed", parse_records("cell"))
        .withColumn("bad", F.col("cell").isNull() | ~F.col("parsed.ok"))
    )


def cell_records(cells: DataFrame) -> DataFrame:
    """The records of all cells that parse, with name, code and world_class as text, total and ratio as numbers."""
    return cells.where(~F.col("bad")).select(*RECORD_KEYS, F.inline("parsed.records")).select(
        *RECORD_KEYS,
        F.col("technologyName").alias("name"),
        F.col("technologyCode").alias("code"),
        F.col("worldClassPatentsInTechnology").alias("world_class"),
        to_numeric("totalPatentsInTechnology").alias("total"),
        to_numeric("specialisation").alias("ratio"),
    )


def compared_values(detail: str) -> list[Column]:
    """The values of a typed detail record in the form in which published records are compared with them."""
    return [
        F.col(f"{detail}.technologyName").alias("name"),
        F.col(f"{detail}.technologyCode").alias("code"),
        F.coalesce(F.col(f"{detail}.worldClassPatentsInTechnology").cast("string"), F.lit("")).alias("world_class"),
        F.col(f"{detail}.totalPatentsInTechnology").cast("double").alias("total"),
        F.col(f"{detail}.specialisation").alias("ratio"),
    ]


def reconciliation(
    long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC,
    materialized: bool = True,
) -> Reconciliation:
    """Build the published and source record tables for every run in `runs`."""
    run_vendors = listed_vendor_runs(runs)
    split = split_run_lines(extract_lines, runs, materialized)
    run_pages = pages_of(split)
    bound = bind_split(split)
    lines = bound.where("well_formed").select(
        "file_name", "line_no", *RUN_KEYS, value_of(spec.published_key).alias("internalId"), "header", "fields", "line"
    )

    published = published_cells(lines, run_vendors, spec)

    # Deliveries of published keys only, each exact repeat once.  Entities in no
    # index never pass the semi-join, however many rows they hold.  The shared keys,
    # the published cells and the source records all derive from this table, so it
    # is stored once: the delivery table is scanned a single time per plan.
    pub_keys = lines.select(*RUN_KEYS, F.col("internalId").alias(spec.key)).distinct()
    deliveries = semi_join_checked(
        long_df.where(F.col(spec.vendor_col).isin(*spec.vendors) & F.col(spec.key).isNotNull()),
        pub_keys.select("cutoff", spec.key).distinct(),
        ["cutoff", spec.key],
        counted=materialized,
        bound=split.where(F.col("line_no") > 0),
    ).distinct()
    if materialized:
        from vendorsnap.session import materialize

        deliveries = materialize(deliveries)
    src_keys = deliveries.select("cutoff", spec.key).distinct()
    shared = pub_keys.join(src_keys, ["cutoff", spec.key]).select(*RUN_KEYS, spec.key)

    cells = parsed_cells(published.join(shared, RUN_KEYS + [spec.key], "left_semi"), spec)
    pub_records = cell_records(cells)

    # Source records of shared entities for the run's vendors.
    targets = shared.join(F.broadcast(run_vendors), RUN_KEYS)
    src = deliveries.select("cutoff", spec.key, spec.vendor_col, typed_detail().alias("d")).join(
        targets, ["cutoff", spec.key, "vendor"]
    )
    src_records = src.select(*RECORD_KEYS, *compared_values("d"))
    return Reconciliation(runs, run_vendors, run_pages, lines, published, shared, cells, pub_records, src_records)


def numbers_equal(a: Column, b: Column, rtol: float, atol: float) -> Column:
    """Both null, identical, or both finite within max(rtol * max(|a|, |b|), atol)."""
    close = (
        is_finite(a)
        & is_finite(b)
        & (F.abs(a - b) <= F.greatest(F.lit(rtol) * F.greatest(F.abs(a), F.abs(b)), F.lit(atol)))
    )
    return F.coalesce((a.isNull() & b.isNull()) | (a == b) | close, F.lit(False))


_VALUE_COLS = ("name", "code", "world_class", "total", "ratio")
_PAIR_KEYS = RECORD_KEYS + ["name_key", "name_null"]


def _stacked(rec: Reconciliation) -> DataFrame:
    """Both sides' records in one table with a side flag and a null-safe name key."""
    def side(df: DataFrame, published: bool) -> DataFrame:
        return df.select(
            *RECORD_KEYS,
            F.coalesce("name", F.lit("")).alias("name_key"),
            F.col("name").isNull().alias("name_null"),
            F.lit(published).alias("is_published"),
            *_VALUE_COLS,
        )

    return side(rec.published_records, True).unionByName(side(rec.source_records, False))


def numbered_pairs(rec: Reconciliation) -> DataFrame:
    """Pair records of equal (run, entity, vendor, name) by their position in field order.

    Both sides are numbered by one window partitioned by the record key and
    ordered by side, then by the other fields: published records get 1..p and
    source records p+1..p+s, so subtracting p gives each side its own
    occurrence.  The pairing aggregate is keyed by (record key, occurrence),
    which the window's partitioning already satisfies, so numbering and pairing
    cost a single shuffle.
    """
    w = Window.partitionBy(*_PAIR_KEYS)
    ordered = w.orderBy(
        F.col("is_published").desc(),
        F.col("code").asc_nulls_first(),
        F.col("total").asc_nulls_first(),
        F.col("world_class").asc_nulls_first(),
        F.col("ratio").asc_nulls_first(),
    )
    stacked = _stacked(rec)
    n_published = F.sum(F.col("is_published").cast("int")).over(w)
    rn = F.row_number().over(ordered)
    numbered = stacked.withColumn(
        "occurrence", F.when(F.col("is_published"), rn).otherwise(rn - n_published)
    )
    values = F.struct(*[F.col(c) for c in _VALUE_COLS])
    paired = numbered.groupBy(*_PAIR_KEYS, "occurrence").agg(
        F.max(F.when(F.col("is_published"), values)).alias("p"),
        F.max(F.when(~F.col("is_published"), values)).alias("s"),
    )
    return paired.select(
        *_PAIR_KEYS,
        "occurrence",
        F.col("p").isNotNull().alias("p_present"),
        F.col("s").isNotNull().alias("s_present"),
        *[F.col("p")[c].alias("p_" + c) for c in _VALUE_COLS],
        *[F.col("s")[c].alias("s_" + c) for c in _VALUE_COLS],
    )


def pair_records(rec: Reconciliation, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """One row per paired or one-sided record with its status and the unequal fields."""
    joined = numbered_pairs(rec)
    both = F.col("p_present") & F.col("s_present")
    eq = {
        "technologyName": F.lit(True),
        "technologyCode": F.col("p_code").eqNullSafe(F.col("s_code")),
        "worldClassPatentsInTechnology": F.col("p_world_class").eqNullSafe(F.col("s_world_class")),
        "totalPatentsInTechnology": numbers_equal(F.col("p_total"), F.col("s_total"), rtol, atol),
        "specialisation": numbers_equal(F.col("p_ratio"), F.col("s_ratio"), rtol, atol),
    }
    all_eq = eq["technologyCode"] & eq["worldClassPatentsInTechnology"] & eq["totalPatentsInTechnology"] & eq["specialisation"]
    status = (
        F.when(~F.col("s_present"), F.lit("only_published"))
        .when(~F.col("p_present"), F.lit("only_source"))
        .when(all_eq, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    unequal = F.filter(
        F.array(*[F.when(~eq[f], F.lit(f)) for f in _FIELD_ORDER]), lambda x: x.isNotNull()
    )
    return joined.select(
        *RECORD_KEYS,
        F.when(~F.col("name_null"), F.col("name_key")).alias("technologyName"),
        F.col("occurrence").cast("int").alias("occurrence"),
        status.alias("status"),
        F.when(both & ~all_eq, unequal).otherwise(F.array().cast("array<string>")).alias("fields"),
        F.col("p_total").alias("published_total"),
        F.col("s_total").alias("source_total"),
        F.col("p_ratio").alias("published_specialisation"),
        F.col("s_ratio").alias("source_specialisation"),
    )


def bad_cell_findings(rec: Reconciliation) -> DataFrame:
    """One finding per skipped published cell: it failed to parse or its column is absent."""
    return rec.cells.where("bad").select(
        *RECORD_KEYS,
        F.lit(None).cast("string").alias("technologyName"),
        F.lit(None).cast("int").alias("occurrence"),
        F.lit("bad_cell").alias("status"),
        F.array().cast("array<string>").alias("fields"),
    )


FINDING_COLUMNS = ["index_symbol", "cutoff", "entityId", "vendor", "technologyName", "occurrence", "status", "fields"]


def findings(rec: Reconciliation, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """Record-level findings of every run: paired, one-sided and bad-cell rows."""
    return pair_records(rec, rtol, atol).select(*FINDING_COLUMNS).unionByName(bad_cell_findings(rec))


def status_counts(pairs: DataFrame, rec: Reconciliation) -> DataFrame:
    """Counts per (run, vendor, status) for every run vendor and all four statuses, zeros included."""
    counts = pairs.groupBy(*RUN_KEYS, "vendor", "status").agg(F.count("*").alias("records"))
    frame = rec.run_vendors.select(*RUN_KEYS, "vendor", F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"))
    return frame.join(counts, RUN_KEYS + ["vendor", "status"], "left").select(
        *RUN_KEYS, "vendor", "status", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


VERDICT_COLUMNS = [
    "index_symbol", "cutoff", "extract_found", "published_entities", "shared_entities", "published_only",
    "n_match", "n_mismatch", "n_only_source", "n_only_published", "bad_cells", "duplicate_keys",
    "missing_columns", "passed",
]


def verdicts(rec: Reconciliation, pairs: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One pass or fail row per run of the grid, with the counts behind it."""
    found = rec.pages.select(*RUN_KEYS).distinct().withColumn("extract_found", F.lit(True))
    members = rec.lines.groupBy(*RUN_KEYS, "internalId").agg(F.count("*").alias("n_lines"))
    member_stats = members.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("published_entities"),
        F.count_if(F.col("n_lines") > 1).alias("duplicate_keys"),
    )
    shared = rec.shared.groupBy(*RUN_KEYS).agg(F.count("*").alias("shared_entities"))
    by_status = pairs.groupBy(*RUN_KEYS).agg(
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in STATUSES]
    )
    bad = rec.cells.where("bad").groupBy(*RUN_KEYS).agg(F.count("*").alias("bad_cells"))
    missing = (
        rec.pages.join(F.broadcast(rec.runs), RUN_KEYS)
        .select(*RUN_KEYS, F.explode(F.array_except(expected_header("vendor_items", spec), F.col("header"))).alias("name"))
        .groupBy(*RUN_KEYS)
        .agg(F.countDistinct("name").alias("missing_columns"))
    )
    out = rec.runs.select(*RUN_KEYS).distinct()
    for part in (found, member_stats, shared, by_status, bad, missing):
        out = out.join(part, RUN_KEYS, "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        *RUN_KEYS,
        F.coalesce("extract_found", F.lit(False)).alias("extract_found"),
        *[
            F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
            for c in ("published_entities", "shared_entities", "n_match", "n_mismatch", "n_only_source",
                      "n_only_published", "bad_cells", "duplicate_keys", "missing_columns")
        ],
    ).withColumn("published_only", F.col("published_entities") - F.col("shared_entities"))
    compared = F.col("n_match") + F.col("n_mismatch") + F.col("n_only_source") + F.col("n_only_published")
    passed = (
        F.col("extract_found")
        & (compared >= 1)
        & (F.col("n_mismatch") == 0)
        & (F.col("n_only_source") == 0)
        & (F.col("n_only_published") == 0)
        & (F.col("bad_cells") == 0)
        & (F.col("duplicate_keys") == 0)
        & (F.col("missing_columns") == 0)
    )
    return out.withColumn("passed", passed).select(*VERDICT_COLUMNS)


# ---- jobs over the tables of a data folder -------------------------------------------------------


def _one_run(spark: SparkSession, root: str, index: str, cutoff: str):
    """Inputs restricted to one run; both filters reach the Parquet scans."""
    c = as_date(cutoff)
    runs = read_table(spark, root, "run_grid").where((F.col("index_symbol") == index) & (F.col("cutoff") == F.lit(c)))
    lines = read_table(spark, root, "extract_lines").where(
        F.col("file_name").contains(f"universe/{index}/{c.strftime('%Y%m%d')}/")
    )
    long_df = read_table(spark, root, "tech_stats").where(F.col("cutoff") == F.lit(c))
    return long_df, lines, runs


def _all_runs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "tech_stats"),
        read_table(spark, root, "extract_lines"),
        read_table(spark, root, "run_grid"),
    )


def reconcile_snapshot_job(spark: SparkSession, root: str, index: str = DEFAULT_INDEX, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Counts of match / mismatch / only_source / only_published per vendor for one run."""
    rec = reconciliation(*_one_run(spark, root, index, cutoff))
    return status_counts(pair_records(rec), rec)


def compare_details_job(
    spark: SparkSession, root: str, index: str = DEFAULT_INDEX, cutoff: str = DEFAULT_CUTOFF,
    rtol: float = 1e-5, atol: float = 1e-8,
) -> DataFrame:
    """Every paired or one-sided detail record of one run with its numbers on both sides."""
    rec = reconciliation(*_one_run(spark, root, index, cutoff))
    return pair_records(rec, rtol, atol).select(
        "entityId", "vendor", "technologyName", "occurrence", "status",
        "published_total", "source_total", "published_specialisation", "source_specialisation",
    )


def write_findings(df: DataFrame, path: str) -> None:
    """Store findings partitioned by cutoff.

    Each cutoff is dealt to a few tasks by entity, so its folder gets few files and a large cutoff is still spread.
    Unlike ranges, that needs no sample, for which the findings would have to be computed twice.
    """
    bucket = F.pmod(F.xxhash64("entityId"), F.lit(FINDING_BUCKETS))
    df.repartition("cutoff", bucket).write.mode("overwrite").partitionBy("cutoff").parquet(path)


def reconcile_findings_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Findings of every grid run, stored partitioned by cutoff and read back."""
    from vendorsnap.plans.snapshot import read_partitioned
    from vendorsnap.session import fresh_dir

    found = findings(reconciliation(*_all_runs(spark, root)))
    path = out or fresh_dir(spark, "reconcile_findings")
    write_findings(found, path)
    return read_partitioned(spark, path, found.select(*FINDING_COLUMNS))


def reconcile_history(long_df: DataFrame, extract_lines: DataFrame, runs: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Verdict per run of `runs`, from one reconciliation plan over all of them."""
    rec = reconciliation(long_df, extract_lines, runs, spec)
    return verdicts(rec, pair_records(rec, spec.rtol, spec.atol), spec)


def reconcile_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Verdict of every grid run from one plan, stored as a table and read back."""
    from vendorsnap.session import fresh_dir

    result = reconcile_history(*_all_runs(spark, root))
    path = out or fresh_dir(spark, "reconcile_history")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*VERDICT_COLUMNS)


def mismatch_trend(rec: Reconciliation, pairs: DataFrame) -> DataFrame:
    """Share of failing records per (index, vendor) from run to run, with its change."""
    from pyspark.sql import Window

    counts = status_counts(pairs, rec).join(rec.pages.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_semi")
    per = counts.groupBy("index_symbol", "vendor", "cutoff").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum(F.when(F.col("status") == "match", F.col("records")).otherwise(0)).cast("bigint").alias("matched"),
    )
    per = per.withColumn("failing", F.col("records") - F.col("matched")).withColumn(
        "share", F.when(F.col("records") > 0, F.col("failing") / F.col("records"))
    )
    # One row per (index, vendor, run): a small table, ordered per (index, vendor).
    w = Window.partitionBy("index_symbol", "vendor").orderBy("cutoff")
    per = per.withColumn("previous_share", F.lag("share").over(w))
    return per.select(
        "index_symbol", "vendor", "cutoff", "records", "failing", "share", "previous_share",
        (F.col("share") - F.col("previous_share")).alias("share_change"),
    )


def mismatch_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of failing detail records per index and vendor from run to run, over the whole grid."""
    rec = reconciliation(*_all_runs(spark, root))
    return mismatch_trend(rec, pair_records(rec))


def ratio_drift_quantiles(pairs: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the relative ratio gap of paired records, per vendor.

    `percentile_approx` keeps a bounded sketch per vendor and merges sketches
    across tasks, so no vendor's gaps are ever gathered in one place; with
    accuracy 10000 the rank error is at most 1/10000.
    """
    p, s = F.col("published_specialisation"), F.col("source_specialisation")
    gaps = pairs.where(
        F.col("status").isin("match", "mismatch") & is_finite(p) & is_finite(s) & ~((p == 0) & (s == 0))
    ).select("vendor", (F.abs(p - s) / F.greatest(F.abs(p), F.abs(s))).alias("gap"))
    agg = gaps.groupBy("vendor").agg(
        F.percentile_approx("gap", list(quantiles), accuracy).alias("values"),
        F.count("*").alias("pairs"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        "vendor",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
        "pairs",
    ).select("vendor", "q", "value", F.col("pairs").cast("bigint"))


def approx_ratio_drift_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the published-versus-source ratio gap per vendor, over all runs."""
    rec = reconciliation(*_all_runs(spark, root))
    return ratio_drift_quantiles(pair_records(rec))


# ---- exact set comparison of detail lists --------------------------------------------------------


def record_set_differences(rec: Reconciliation) -> DataFrame:
    """Records in one side's set and not the other's, per shared entity and vendor.

    Sets ignore order and repeats; texts compare exactly and numbers exactly with
    no tolerance, null equal to null.  Both sides are stacked and grouped by the
    whole record once (grouping treats null as equal to null and NaN as equal to
    NaN), which replaces two set differences and their four shuffles with one.
    """
    cols = [*RECORD_KEYS, "name", "code", "total", "world_class", "ratio"]
    stacked = rec.published_records.select(*cols, F.lit(1).alias("p"), F.lit(0).alias("s")).unionByName(
        rec.source_records.select(*cols, F.lit(0).alias("p"), F.lit(1).alias("s"))
    )
    sides = stacked.groupBy(*cols).agg(F.max("p").alias("p"), F.max("s").alias("s"))
    one_sided = sides.where(F.col("p") + F.col("s") == 1)
    return one_sided.select(
        *RECORD_KEYS,
        F.when(F.col("p") == 1, F.lit("published_only")).otherwise(F.lit("source_only")).alias("side"),
        F.col("name").alias("technologyName"),
        F.col("code").alias("technologyCode"),
        F.col("total").alias("totalPatentsInTechnology"),
        F.col("world_class").alias("worldClassPatentsInTechnology"),
        F.col("ratio").alias("specialisation"),
    )


def compare_record_sets_job(spark: SparkSession, root: str, index: str = DEFAULT_INDEX, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Detail records in only one side's set, per shared entity and vendor of one run."""
    diff = record_set_differences(reconciliation(*_one_run(spark, root, index, cutoff)))
    return diff.drop("index_symbol", "cutoff")


def entity_fingerprint_diff(rec: Reconciliation) -> DataFrame:
    """Per run with an extract and vendor: shared entities, and those whose detail sets differ."""
    with_extract = rec.run_vendors.join(rec.pages.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_semi")
    compared = rec.shared.groupBy(*RUN_KEYS).agg(F.count("*").alias("compared"))
    differing = (
        record_set_differences(rec)
        .select(*RECORD_KEYS)
        .distinct()
        .groupBy(*RUN_KEYS, "vendor")
        .agg(F.count("*").alias("differing"))
    )
    return (
        with_extract.join(compared, RUN_KEYS, "left")
        .join(differing, RUN_KEYS + ["vendor"], "left")
        .select(
            *RUN_KEYS,
            "vendor",
            F.coalesce("compared", F.lit(0)).cast("bigint").alias("compared"),
            F.coalesce("differing", F.lit(0)).cast("bigint").alias("differing"),
        )
    )


def entity_fingerprint_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Shared entities per run and vendor, and how many of them have differing detail sets."""
    return entity_fingerprint_diff(reconciliation(*_all_runs(spark, root)))
