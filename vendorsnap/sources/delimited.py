"""Delimited text held as lines in a table: splitting, header binding and quarantine.

Published extracts and CSV exports arrive as files of text lines.  Each line is
split with a regular expression that honours standard quoting (a field wrapped
in double quotes may hold the delimiter and doubled quotes), so splitting stays
a JVM expression; each page's header line is joined back to its data lines so
that columns bind by name, whatever their order on the page.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorsnap.operators.joins import broadcast_checked

# Most headers sent to every task; one takes about a kilobyte.
SENT_HEADERS = 50_000

# Quoted fields are matched in "unrolled" form with possessive quantifiers: the
# loop runs once per doubled quote instead of once per character, so very long
# cells do not exhaust the regular-expression engine's stack.
_QUOTED_FULL = r'^"[^"]*+(?:""[^"]*+)*+"$'
_QUOTED_INNER = r'(?s)^"(.*)"$'


def field_pattern(sep: str) -> str:
    """Regular expression matching `sep` followed by one field (group 1).

    Every match starts with a separator, so no match is empty and a leading
    empty field is not skipped; the line is split with a separator put in front.
    """
    s = re.escape(sep)
    return rf'{s}("[^"]*+(?:""[^"]*+)*+"(?={s}|\z)|[^{s}]*+)'


def split_delimited(line: Column | str, sep: str = "|") -> Column:
    """Split a line into its fields as array<string>, unquoting quoted fields.

    Empty fields are ''; nothing is trimmed or retyped.  An empty line has no fields.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field_pattern(sep)), 1)
    fields = F.transform(
        raw,
        lambda x: F.when(
            x.rlike(_QUOTED_FULL),
            F.regexp_replace(F.regexp_extract(x, _QUOTED_INNER, 1), '""', '"'),
        ).otherwise(x),
    )
    return F.when(line == "", F.array().cast("array<string>")).otherwise(fields)


def headers_of(split: DataFrame) -> DataFrame:
    """(file_name, header) of split lines, to be joined with the lines.

    Headers are sent to every task behind a count, so the lines of one large file stay spread over tasks.
    """
    return broadcast_checked(split.where(F.col("line_no") == 0).select("file_name", F.col("fields").alias("header")), SENT_HEADERS)


def bind_to_headers(lines: DataFrame, sep: str) -> DataFrame:
    """Split every line of every file and attach its file's header.

    `lines` has file_name, line_no (0 is the header) and line.  The result has one
    row per data line: file_name, line_no, line, header (array of names), fields
    (array of values) and well_formed (same number of fields as the header).
    Lines of a file without a header line have a null header and are not well formed.
    """
    split = lines.select("file_name", "line_no", "line", split_delimited("line", sep).alias("fields"))
    headers = headers_of(split)
    data = split.where(F.col("line_no") > 0)
    return data.join(headers, "file_name", "left").withColumn(
        "well_formed", F.col("header").isNotNull() & (F.size("fields") == F.size("header"))
    )


def value_of(name: Column | str, header: str = "header", fields: str = "fields") -> Column:
    """The field under header name `name` (first occurrence), or null when the header lacks it."""
    name = F.lit(name) if isinstance(name, str) else name
    pos = F.array_position(F.col(header), name)
    return F.when(pos > 0, F.get(F.col(fields), (pos - 1).cast("int")))


def cells(bound: DataFrame) -> DataFrame:
    """One row per (file, well-formed data line, header column): column_name and value."""
    return bound.where("well_formed").select(
        "file_name",
        "line_no",
        F.inline(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("value"))),
    )


def malformed_lines(bound: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's, with both counts; null where a file has no header."""
    return bound.where(~F.col("well_formed")).select(
        "file_name",
        "line_no",
        "line",
        F.size("fields").alias("fields"),
        F.when(F.col("header").isNotNull(), F.size("header")).alias("expected_fields"),
    )
