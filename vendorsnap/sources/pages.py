"""Writing published extract pages: `universe/<index>/<yyyymmdd>/page-<n>.psv`, pipe-delimited, header first."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorsnap.session import move_files

#: Members on one page, about.
PAGE_MEMBERS = 50_000
_PART = re.compile(r"/index_symbol=([^/]+)/day=([0-9]{8})/page=([0-9]+)/part-[^/]+$")


def quoted_field(value: Column, sep: str = "|") -> Column:
    """A value as one field of a line: null is blank, quotes are doubled, and a line break becomes a space."""
    text = F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"\r?\n|\r", " ")
    special = text.contains(sep) | text.contains('"')
    return F.when(special, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def page_lines(members: DataFrame, page_members: int = PAGE_MEMBERS) -> DataFrame:
    """(index_symbol, day, page, line_no, line): pages of members given as index_symbol, cutoff, header and fields.

    A run's members are dealt to as many pages as their number asks for, by a hash of their first field, and stand in its
    order.  The header must be the same for all members of a run.
    """
    run = ["index_symbol", "cutoff"]
    sizes = members.groupBy(*run).agg(F.count("*").alias("members"), F.first("header").alias("names"))
    pages = F.ceil(F.col("members") / page_members)
    joined = lambda fields: F.array_join(F.transform(fields, lambda value: quoted_field(value)), "|")
    place = [F.col("index_symbol"), F.date_format("cutoff", "yyyyMMdd").alias("day")]
    data = members.join(sizes.select(*run, pages.alias("pages")), run).select(
        *place, (F.pmod(F.xxhash64(F.col("fields")[0]), "pages") + 1).alias("page"), F.lit(1).alias("line_no"), F.col("fields")[0].alias("key"), joined("fields").alias("line"),
    )
    # A page that no member fell to still has its header.
    headers = sizes.select(*place, F.explode(F.sequence(F.lit(1).cast("long"), pages)).alias("page"), F.lit(0).alias("line_no"), F.lit("").alias("key"), joined("names").alias("line"))
    return data.unionByName(headers)


def write_pages(members: DataFrame, folder: str, page_members: int = PAGE_MEMBERS) -> None:
    """Write the pages of `page_lines` below `folder`, each as one file under its published name.

    Spark writes each page whole below a folder of its own, from which the files are then moved: readers see whole pages only.
    """
    spark, unfinished = members.sparkSession, f"{folder}/_unfinished-{uuid.uuid4().hex}"
    page = ["index_symbol", "day", "page"]
    ordered = page_lines(members, page_members).repartition(*page).sortWithinPartitions(*page, "line_no", "key")
    ordered.select(*page, "line").write.partitionBy(*page).text(unfinished)
    move_files(spark, unfinished, lambda path: (m := _PART.search(path)) and f"{folder}/universe/{m[1]}/{m[2]}/page-{m[3]}.psv")
