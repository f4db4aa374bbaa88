"""Wide snapshots and the export's wide form against plain-Python builds, and reshaping laws."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_same, rows_of, norm
from vendorsnap.operators.reshape import nest_records
from vendorsnap.plans import snapshot as S
from vendorsnap.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wide_snapshot_history_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    grid = {g["cutoff"] for g in brute.table(root, "run_grid")}
    expected = [tuple(norm(x) for x in r) for r in brute.wide_snapshot(brute.table(root, "tech_stats"), grid)]
    got = S.wide_snapshot_history(read_table(spark, root, "tech_stats"), read_table(spark, root, "run_grid"))
    assert_same(rows_of(got), expected, "wide_snapshot_history")


def test_wide_snapshot_one_cutoff(spark, sf001):
    expected = brute.wide_snapshot(brute.table(sf001, "tech_stats"), {dt.date(2024, 12, 31)})
    got = S.wide_snapshot_job(spark, sf001)
    assert_same(rows_of(got), [tuple(norm(x) for x in r) for r in expected], "wide_snapshot")


def test_stored_history_reads_back_unchanged(spark, sf0001, scratch):
    stored = S.wide_snapshot_history_job(spark, sf0001, out=scratch)
    direct = S.wide_snapshot_history(read_table(spark, sf0001, "tech_stats"), read_table(spark, sf0001, "run_grid"))
    assert [(f.name, f.dataType.simpleString()) for f in stored.schema] == [
        (f.name, f.dataType.simpleString()) for f in direct.schema
    ]
    assert_same(rows_of(stored), rows_of(direct), "stored history")


def test_first_row_keeps_its_nulls(spark):
    # made-up rows: the first delivered row has a null owner, a later one has a value
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (dt.date(2024, 12, 31), "TechTrendMetaverse", "E1", None, 5, 1, 0, "A", "c", 1, 1.0, 0.5, 1, t0),
        (dt.date(2024, 12, 31), "TechTrendMetaverse", "E1", "x", 6, 1, 0, "B", "c", 1, 1.0, 0.5, 2, t1),
    ]
    from vendorsnap.spec import LONG_SCHEMA

    df = spark.createDataFrame(rows, LONG_SCHEMA)
    w = S.wide_snapshot(df).collect()[0]
    assert w["owner__TechTrendMetaverse"] is None and w["totalPatents__TechTrendMetaverse"] == 5
    assert w["owner__TechTrendEnergyPatent"] is None and w["technologydetails__TechTrendEnergyPatent"] is None
    assert len(w["technologydetails__TechTrendMetaverse"]) == 2


def test_nest_then_explode_restores_rows(spark, odd):
    long_df = read_table(spark, odd, "tech_stats")
    nested = nest_records(long_df)
    back = nested.select("cutoff", "vendor", "entityId", F.inline("records"))
    flat = long_df.where(F.col("entityId").isNotNull()).select(
        "cutoff", "vendor", "entityId", "technologyName", "technologyCode", "totalPatentsInTechnology",
        "worldClassPatentsInTechnology", "specialisation",
    )
    assert_same(rows_of(back), rows_of(flat), "nest/explode")


def test_records_json_round_trip(spark, sf001):
    from vendorsnap.functions.records import JSON_READ_OPTIONS
    from vendorsnap.spec import DETAIL_TYPE
    from pyspark.sql import types as T

    j = S.records_to_json_job(spark, sf001)
    back = j.select("entityId", "vendor", F.from_json("json", T.ArrayType(DETAIL_TYPE), JSON_READ_OPTIONS).alias("l"))
    lists = S.select_attribute_job(spark, sf001)
    assert_same(rows_of(back), rows_of(lists), "json round trip")
    for r in j.limit(50).collect():
        for rec in json.loads(r.json):
            assert list(rec) == list(brute.FIELDS)


def test_sink_csv_reads_back(spark, sf001, scratch):
    back = S.sink_wide_csv_job(spark, sf001, out=scratch)
    wide = S.wide_snapshot_job(spark, sf001)
    assert back.count() == wide.count()
    got = {r.entityId: r for r in back.collect()}
    for r in wide.collect():
        g = got[r.entityId]
        for v in brute.LISTED:
            assert g[f"owner__{v}"] == (r[f"owner__{v}"] or "")
            tp = r[f"totalPatents__{v}"]
            assert g[f"totalPatents__{v}"] == ("" if tp is None else str(tp))
            lst = r[f"technologydetails__{v}"]
            cell = g[f"technologydetails__{v}"]
            if lst is None:
                assert cell == ""
            else:
                assert [tuple(x.values()) for x in json.loads(cell)] == [tuple(x) for x in lst]


def test_preview_is_first_keys(spark, sf001):
    got = [r.entityId for r in S.preview_wide_job(spark, sf001).collect()]
    keys = sorted(r.entityId for r in S.wide_snapshot_job(spark, sf001).select("entityId").collect())
    assert got == keys[:3]


def test_sort_details_order(spark, sf001):
    rows = S.sort_details_job(spark, sf001).collect()
    def key(r):
        blank = r.technologyName in (None, "")
        return (r.entityId, blank, r.technologyName or "", r.vendor)
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
