"""Streams, rejects and parsing on tables as large deployments have them: folders of part files, split batches."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, rows_of
from vendorsnap.functions.records import parse_records
from vendorsnap.plans.incremental import current_deliveries, merge_deliveries, rejected_deliveries
from vendorsnap.plans.run_check import UnknownRuns, requested_runs
from vendorsnap.sources.tables import read_table
from vendorsnap.spec import DETAIL_FIELDS
from vendorsnap.streaming import deliveries


def test_streams_read_folder_tables(spark, sf0001, scratch):
    read_table(spark, sf0001, "tech_stats").repartition(3).write.parquet(f"{scratch}/tech_stats.parquet")
    for job in (deliveries.delivery_lateness_stream_job, deliveries.delivery_stream_latest_job):
        whole = rows_of(job(spark, sf0001))
        assert whole
        assert_same(rows_of(job(spark, scratch)), whole, job.__name__)


def test_rejects_of_a_split_batch_add_up(spark, sf0001, scratch):
    one = read_table(spark, sf0001, "tech_stats").limit(1).withColumns({"entityId": F.lit(None).cast("string"), "batch_id": F.lit(7).cast("long")})
    parts = [one.withColumn("owner", F.lit(name)) for name in ("first", "second")]
    for part in (parts[0], parts[1], parts[0]):
        merge_deliveries(spark, scratch, part)
    assert sorted(r.owner for r in rejected_deliveries(spark, scratch, one).collect()) == ["first", "second"]
    assert current_deliveries(spark, scratch, one).count() == 0


def test_text_after_a_record_list_is_malformed(spark):
    record = json.dumps(dict.fromkeys(DETAIL_FIELDS, "a"))
    cells = {f"[{record}]": True, f"[{record}] junk ]": False, f"[{record}][{record}]": False, f"[{record}],[{record}]": False, f"[{record}],\"x\":[{record}]": False, " [] ": True, "": True}
    df = spark.createDataFrame([(c,) for c in cells], "cell string").withColumn("p", parse_records("cell"))
    assert {r.cell: r.p.ok for r in df.select("cell", F.struct("p.ok").alias("p")).collect()} == cells


def test_cutoffs_outside_the_grid_are_refused_without_an_index(spark):
    grid = spark.createDataFrame([("I", dt.date(2024, 1, 31))], "index_symbol string, cutoff date")
    assert requested_runs(grid, None, ["2024-01-31"]).count() == 1
    with pytest.raises(UnknownRuns, match="2024-02-29"):
        requested_runs(grid, None, ["2024-01-31", "2024-02-29"])
