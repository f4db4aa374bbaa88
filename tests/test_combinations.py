"""Combinations of rows without a key, which all match each other."""

from pyspark.sql import functions as F

from vendorsnap.operators.joins import combinations


def most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_table_without_rows_gives_nulls(spark):
    a, b = spark.createDataFrame([(1,), (None,)], "a int"), spark.createDataFrame([(3,), (4,)], "b int")
    rows = lambda *frames: sorted(map(str, map(tuple, combinations(list(frames)).collect())))
    assert rows(a, b) == sorted(["(1, 3)", "(1, 4)", "(None, 3)", "(None, 4)"])
    assert rows(a.limit(0), b) == ["(None, 3)", "(None, 4)"]
    assert rows(a, b.limit(0)) == ["(1, None)", "(None, None)"]
    assert rows(a.limit(0), b.limit(0)) == []
