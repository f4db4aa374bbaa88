"""Column-level conversions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendorsnap.spec import NULL_WORDS

# A number as text: optional sign, digits with optional fraction (or a fraction
# alone), optional exponent; or inf / infinity in any case with optional sign.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^(?i)[+-]?(?:inf|infinity)$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither NaN nor infinite; null for null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) < F.lit(_INF))


def to_numeric(c: Column | str) -> Column:
    """Parse text as a double; anything that is not a plain number gives null.

    Leading and trailing spaces are ignored.  Spark's own cast would also accept
    `1d`, `1f` and `nan`, so the text is checked against the number grammar first.
    """
    t = F.trim(_col(c))
    ok = t.rlike(NUMBER_PATTERN) | t.rlike(INFINITY_PATTERN)
    return F.when(ok, t.try_cast("double"))


def numeric_or_original(c: Column | str) -> Column:
    """struct(number, original): the parsed number, or the original text when it is not a number."""
    c = _col(c)
    n = to_numeric(c)
    return F.struct(n.alias("number"), F.when(n.isNull(), c).alias("original"))


def truncate_to_long(c: Column | str) -> Column:
    """Truncate a double toward zero; null for null, NaN, infinity or out of range."""
    c = _col(c)
    return F.when(is_finite(c), c.try_cast("bigint"))


def int_or_blank(c: Column | str) -> Column:
    """A number truncated toward zero as decimal digits, or '' when it is not a usable number."""
    return F.coalesce(truncate_to_long(c).cast("string"), F.lit(""))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, infinity included, is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def blank_null_tokens(c: Column | str) -> Column:
    """Whole-value 'nan' or 'none' in any case becomes ''; no trimming, null stays null."""
    c = _col(c)
    return F.when(F.lower(c).isin(*NULL_WORDS), F.lit("")).otherwise(c)


def fill_blank(c: Column | str) -> Column:
    """Missing becomes '' so that missing compares equal to blank."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def clean_detail_text(c: Column | str) -> Column:
    """Detail text as the snapshot stores it: null, 'nan' or 'none' (any case) become ''."""
    return fill_blank(blank_null_tokens(c))


def normalize_quotes(c: Column | str) -> Column:
    """Replace every single quote by a double quote; the length never changes."""
    return F.translate(_col(c), "'", '"')


def date_key(c: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def parse_date_key(text: Column | str) -> Column:
    """'YYYY-MM-DD' text (one or two digit month and day) as the integer yyyymmdd; null when invalid."""
    return date_key(F.try_to_date(_col(text), "yyyy-M-d"))


def double_text(c: Column | str) -> Column:
    """A double as text that reads back as the same double: 'NaN', 'Infinity', '-Infinity' or decimal/exponent digits."""
    return _col(c).cast("string")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_midnight_seconds(d: Column | str) -> Column:
    """Seconds since the epoch of 00:00 UTC on a date."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(86400)


def delivered_late(cutoff: Column | str, delivered_at: Column | str, days: int = 5) -> Column:
    """True when a row landed at or after 00:00 UTC of the day `days` days after its cutoff."""
    return F.unix_seconds(_col(delivered_at)) >= utc_midnight_seconds(F.date_add(_col(cutoff), days))
