"""Queries whose result plain SQL can state, checked against DuckDB over the same tables."""

import pytest

from tests.helpers import assert_same, duck, norm
from vendorsnap.operators import quality
from vendorsnap.plans import delivery_checks, published, trends
from vendorsnap.sources import sql

CASES = {
    "filter_vendor": (quality.filter_vendor_job, quality.FILTER_VENDOR_SQL),
    "project_detail_columns": (quality.project_detail_columns_job, quality.PROJECT_DETAIL_COLUMNS_SQL),
    "distinct_rows": (quality.distinct_rows_job, quality.DISTINCT_ROWS_SQL),
    "union_distinct": (quality.union_distinct_job, quality.UNION_DISTINCT_SQL),
    "late_deliveries": (quality.late_deliveries_job, quality.LATE_DELIVERIES_SQL),
    "stray_cutoffs": (quality.stray_cutoffs_job, quality.STRAY_CUTOFFS_SQL),
    "unlisted_vendor_rows": (quality.unlisted_vendor_rows_job, quality.UNLISTED_VENDOR_ROWS_SQL),
    "null_profile": (quality.null_profile_job, quality.NULL_PROFILE_SQL),
    "owner_conflicts": (quality.owner_conflicts_job, quality.OWNER_CONFLICTS_SQL),
    "restatements": (quality.restatements_job, quality.RESTATEMENTS_SQL),
    "vendor_overlap_matrix": (quality.vendor_overlap_matrix_job, quality.VENDOR_OVERLAP_MATRIX_SQL),
    "dedup_first": (quality.dedup_first_job, quality.DEDUP_FIRST_SQL),
    "number_occurrences": (quality.number_occurrences_job, quality.NUMBER_OCCURRENCES_SQL),
    "int_or_blank": (quality.int_or_blank_job, quality.INT_OR_BLANK_SQL),
    "blank_null_tokens": (quality.blank_null_tokens_job, quality.BLANK_NULL_TOKENS_SQL),
    "fill_blank": (quality.fill_blank_job, quality.FILL_BLANK_SQL),
    "attribute_history": (quality.attribute_history_job, quality.ATTRIBUTE_HISTORY_SQL),
    "snapshot_at": (sql.snapshot_at_job, sql.SNAPSHOT_AT_SQL),
    "tag_vendor": (sql.tag_vendor_job, sql.TAG_VENDOR_SQL),
    "sql_template_cutoff": (sql.sql_template_cutoff_job, sql.SQL_TEMPLATE_CUTOFF_SQL),
    "date_key": (published.date_key_job, published.DATE_KEY_SQL),
    "extract_coverage": (published.extract_coverage_job, published.EXTRACT_COVERAGE_SQL),
    "vendor_coverage_changes": (quality.vendor_coverage_changes_job, quality.VENDOR_COVERAGE_CHANGES_SQL),
    "batch_summary": (quality.batch_summary_job, quality.BATCH_SUMMARY_SQL),
    "delivery_manifest_check": (delivery_checks.delivery_manifest_check_job, delivery_checks.DELIVERY_MANIFEST_CHECK_SQL),
    "count_contradictions": (delivery_checks.count_contradictions_job, delivery_checks.COUNT_CONTRADICTIONS_SQL),
    "count_spikes": (trends.count_spikes_job, trends.COUNT_SPIKES_SQL),
    "technology_trend": (trends.technology_trend_job, trends.TECHNOLOGY_TREND_SQL),
    "vendor_disagreements": (trends.vendor_disagreements_job, trends.VENDOR_DISAGREEMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, text = CASES[name]
    got = job(spark, root)
    con = duck(root)
    expected = [tuple(norm(x) for x in r) for r in con.execute(text).fetchall()]
    from tests.helpers import rows_of

    assert_same(rows_of(got), expected, name)
