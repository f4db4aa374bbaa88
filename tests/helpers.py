"""Comparing result tables from Spark, DuckDB and plain Python."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck(root: str):
    """A DuckDB connection with every table of `root` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("tech_stats", "extract_lines", "export_lines", "run_grid", "delivery_manifest"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        if math.isinf(v):
            return ("~inf", v > 0)
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sorted_rows(rows) -> list:
    return sorted(rows, key=repr)


def assert_same(spark_rows, other_rows, label=""):
    a, b = sorted_rows(spark_rows), sorted_rows(other_rows)
    if a != b:
        sa, sb = set(map(repr, a)), set(map(repr, b))
        only_a = [x for x in a if repr(x) not in sb][:5]
        only_b = [x for x in b if repr(x) not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} vs {len(b)} rows\n  only in first: {only_a}\n  only in second: {only_b}"
        )
