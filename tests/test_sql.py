"""Stored SQL text with bound parameters and the vendor table function."""

import pytest

from vendorsnap.sources import sql


def test_invalid_date_fails_before_reading(spark):
    # a folder that does not exist: reading it would raise a different error
    with pytest.raises(ValueError):
        sql.sql_template_cutoff_job(spark, "/nonexistent-folder", cutoff="2024-02-30")


def test_cutoff_key():
    assert sql.cutoff_key("2024-03-28") == 20240328
    with pytest.raises(ValueError):
        sql.cutoff_key("28.03.2024")


def test_table_function_matches_filter(spark, sf001):
    from tests.helpers import assert_same, rows_of
    from vendorsnap.sources.tables import read_table

    read_table(spark, sf001, "tech_stats").createOrReplaceTempView("vendor_deliveries")
    sql.register_vendor_rows_function(spark)
    via_sql = spark.sql("SELECT * FROM vendor_rows_at(:k, 'TechTrendMetaverse')", args={"k": 20241231})
    direct = sql.snapshot_at(read_table(spark, sf001, "tech_stats"), "2024-12-31", "TechTrendMetaverse")
    assert_same(rows_of(via_sql), rows_of(direct), "table function")
