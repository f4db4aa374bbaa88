"""Filtering a large table by a set of keys, broadcasting the keys only behind a size check, and combining row sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most key rows broadcast to every task; keys here are a date and a short text or a
# number, about 50 bytes each, so at most some 50 MB.
BROADCAST_KEY_LIMIT = 1_000_000


def _broadcastable(keys: DataFrame, counted: bool, limit: int, bound: DataFrame | None) -> bool:
    return counted and (bound if bound is not None else keys).count() <= limit


def semi_join_checked(big: DataFrame, keys: DataFrame, on: list[str], counted: bool = True,
                      limit: int = BROADCAST_KEY_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Rows of `big` whose `on` columns appear in `keys`.

    The key set is counted first; when it holds at most `limit` rows it is
    broadcast, so `big` is filtered where it is read and never shuffled for the
    join (a key that holds a large share of `big` but is not in `keys` costs
    nothing).  Beyond the limit the semi-join is shuffled, where adaptive
    execution splits skewed partitions.  With `counted` false the choice is left
    to adaptive execution's own size measurement.  `bound`, when given, is a
    cheaper table with at least as many rows as `keys` (such as the lines the
    keys come from), counted instead of the keys themselves.
    """
    if _broadcastable(keys, counted, limit, bound):
        return big.join(F.broadcast(keys), on, "left_semi")
    return big.join(keys, on, "left_semi")


def anti_join_checked(big: DataFrame, keys: DataFrame, on: list[str], limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Rows of `big` whose `on` columns do not appear in `keys`, broadcasting `keys` only when counted small."""
    if _broadcastable(keys, True, limit, None):
        return big.join(F.broadcast(keys), on, "left_anti")
    return big.join(keys, on, "left_anti")


def broadcast_checked(side: DataFrame, limit: int) -> DataFrame:
    """A table to join with, marked to be sent to every task if it has at most `limit` rows."""
    return F.broadcast(side) if side.count() <= limit else side


def combinations(frames: list[DataFrame]) -> DataFrame:
    """Every combination of one row from each table; a table without rows gives nulls, and only empty tables give no row.

    The result is as large as the product of the tables, so each is small enough to be sent to every task
    whenever the result can be stored.  The rows combined so far are dealt out again before every step, so
    that all tasks share the work even though the tables themselves would fit into one.
    """
    spark = frames[0].sparkSession
    given = [f"_given{i}" for i in range(len(frames))]
    found = spark.range(1)
    for name, frame in zip(given, frames, strict=True):
        rows = F.broadcast(frame.withColumn(name, F.lit(True)))
        found = found.repartition(4 * spark.sparkContext.defaultParallelism).join(rows, F.lit(True), "left")
    return found.where(F.coalesce(*given)).drop("id", *given)
