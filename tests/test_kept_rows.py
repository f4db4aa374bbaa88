"""How the first and latest delivered rows travel between tasks."""

from pyspark.sql import functions as F

from vendorsnap.operators.quality import attribute_history
from vendorsnap.operators.reshape import dedup_first, first_totals
from vendorsnap.plans.incremental import latest_in_ranges
from vendorsnap.plans.trends import vendor_disagreements


def deliveries(spark):
    columns = {
        "cutoff": "date_add(date'2024-12-31', cast(id % 1 as int))", "vendor": "concat('v', id % 1)", "entityId": "cast(id % 5 as string)", "owner": "if(id < 5, null, 'x')", "totalPatents": "id",
        "environment": "id", "environmentWorldClass": "id", "technologyName": "concat('t', id % 1)", "technologyCode": "'c'", "totalPatentsInTechnology": "id",
        "worldClassPatentsInTechnology": "1D", "specialisation": "1D", "batch_id": "id", "delivered_at": "timestamp'2025-01-01'",
    }
    return spark.range(20).select(*[F.expr(e).alias(c) for c, e in columns.items()])


def plan_of(df):
    return df._jdf.queryExecution().sparkPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


def test_latest_rows_are_shuffled_once(spark):
    latest = latest_in_ranges(deliveries(spark))
    assert plan_of(latest)[1].count("Exchange ") == 1
    assert sorted((r.entityId, r.owner, r.batch_id) for r in latest.collect()) == [(str(i), "x", 15 + i) for i in range(5)]


def test_first_rows_hold_each_column_once(spark):
    first = dedup_first(deliveries(spark))
    assert "min_by" not in plan_of(first)[0]
    assert first.columns == deliveries(spark).columns
    assert sorted((r.entityId, r.owner, r.batch_id) for r in first.collect()) == [(str(i), None, i) for i in range(5)]


def test_first_totals_are_those_of_the_first_rows(spark):
    rows = deliveries(spark)
    twice = rows.union(rows.withColumn("batch_id", F.lit(0)).withColumn("owner", F.lit("y")))
    columns = ["cutoff", "vendor", "entityId", "owner", "totalPatents", "batch_id", "delivered_at"]
    found = first_totals(twice)
    assert found.columns == columns
    assert sorted(found.collect(), key=str) == sorted(dedup_first(twice).select(columns).collect(), key=str)


def test_disagreements_keep_only_owners_and_totals(spark):
    assert "technologyName" not in plan_of(vendor_disagreements(deliveries(spark), ("v0", "v1")))[0]


def test_attribute_history_keeps_only_owners_and_totals(spark):
    rows = deliveries(spark)
    assert "technologyName" not in plan_of(attribute_history(rows, rows.select("cutoff"), ("v0", "v1")))[0]
