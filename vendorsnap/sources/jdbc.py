"""Reading vendor rows from a relational database over JDBC, split into parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses that split [lower, upper] into `parts` disjoint ranges covering every value.

    The first range also takes values below `lower` and NULL, the last those above
    `upper`, so no row is lost or read twice whatever the bounds.
    """
    parts = max(1, parts)
    step = max(1, (upper - lower + parts) // parts)
    edges = [lower + i * step for i in range(1, parts)]
    preds = []
    prev = None
    for e in edges:
        preds.append(f"{column} < {e}" + (f" AND {column} >= {prev}" if prev is not None else f" OR {column} IS NULL"))
        prev = e
    preds.append(f"{column} >= {prev}" if prev is not None else "1 = 1")
    return preds


def scan_jdbc(
    spark: SparkSession, url: str, query: str, column: str, lower: int, upper: int, parts: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of `query` read by `parts` parallel tasks, one range of `column` each."""
    return spark.read.jdbc(
        url, f"({query}) q", predicates=range_predicates(column, lower, upper, parts), properties=properties or {}
    )
