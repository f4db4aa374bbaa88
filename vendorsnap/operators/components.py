"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorsnap.session import materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """For edges (a, b) between ordered values: (node, label), the smallest node it can reach, for all but the smallest.

    Alternates two steps: every node ties its larger neighbours, then its smaller ones, to the smallest node next
    to it.  The edges stay about as many and end as stars around the smallest nodes, after a number of steps that
    grows with the logarithm of the longest path.  Each step aggregates before it shuffles and is stored.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(least, "a")
        edges = materialize(
            tied.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).distinct()
        )
