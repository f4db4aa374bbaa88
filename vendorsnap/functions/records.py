"""Detail record lists: building, serialising and parsing them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorsnap.functions.scalars import clean_detail_text, nan_to_null, truncate_to_long
from vendorsnap.spec import DETAIL_FIELDS, TEXT_DETAIL_TYPE

# Reading published record text: JSON, or Python-style text with single-quoted strings.
JSON_READ_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowNonNumericNumbers": "true",
}

_RECORDS_AS_MAPS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
_HELD_RECORDS = T.StructType([T.StructField("r", T.ArrayType(_RECORDS_AS_MAPS))])


def typed_detail(prefix: str = "") -> Column:
    """The typed detail record of a long vendor row as the wide snapshot stores it.

    Names and codes that are null or spell nan/none become ''; the world-class count is
    truncated to an integer (null for null or NaN); a NaN ratio becomes null.
    """
    p = prefix
    return F.struct(
        clean_detail_text(F.col(p + "technologyName")).alias("technologyName"),
        clean_detail_text(F.col(p + "technologyCode")).alias("technologyCode"),
        F.col(p + "totalPatentsInTechnology").cast("bigint").alias("totalPatentsInTechnology"),
        truncate_to_long(F.col(p + "worldClassPatentsInTechnology")).alias("worldClassPatentsInTechnology"),
        nan_to_null(F.col(p + "specialisation")).alias("specialisation"),
    )


def raw_detail() -> Column:
    """The detail record of a long vendor row with its values unchanged."""
    return F.struct(*[F.col(f) for f in DETAIL_FIELDS])


def records_to_json(c: Column | str, double_fields: tuple[str, ...] = ("specialisation",)) -> Column:
    """Serialise a list of records as a JSON array; null fields are written as null.

    Spark writes non-finite doubles as the strings "NaN" / "Infinity"; for the
    given double fields they are unquoted (NaN, Infinity, -Infinity) so that JSON
    readers that accept them, Spark's and Python's included, read numbers back.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.to_json(c, {"ignoreNullFields": "false"})
    if double_fields:
        names = "|".join(double_fields)
        text = F.regexp_replace(text, rf'"({names})":"(NaN|-?Infinity)"', '"$1":$2')
    return text


def parse_records(text: Column | str, fields: tuple[str, ...] = DETAIL_FIELDS) -> Column:
    """Parse a published detail cell into struct(records, ok, reason).

    A blank cell gives records null, ok true.  Otherwise the text must be a list
    of objects in JSON or with single-quoted strings; fields bind by name.  When it
    is not such a list, reason is 'malformed'; when a record carries a field
    outside `fields` it is 'unknown_field', and when one lacks a field it is
    'missing_field' (unknown wins).  Records keep the values as written, as text.
    """
    t = F.col(text) if isinstance(text, str) else text
    # Held in an object and a list, the cell must end where its own list does: text after that breaks the JSON.
    held = F.from_json(F.concat(F.lit('{"r":['), t, F.lit("]}")), _HELD_RECORDS, JSON_READ_OPTIONS)["r"]
    wanted = F.array(*[F.lit(f) for f in fields])
    trimmed = F.trim(t)
    listed = trimmed.startswith("[") & trimmed.endswith("]")

    def checked(maps: Column) -> Column:
        malformed = ~listed | maps.isNull() | F.exists(maps, lambda m: m.isNull())
        unknown = F.exists(maps, lambda m: F.size(F.array_except(F.map_keys(m), wanted)) > 0)
        missing = F.exists(maps, lambda m: F.size(F.array_except(wanted, F.map_keys(m))) > 0)
        blank = t.isNull() | (trimmed == "")
        reason = (
            F.when(blank, F.lit(None))
            .when(malformed, F.lit("malformed"))
            .when(unknown, F.lit("unknown_field"))
            .when(missing, F.lit("missing_field"))
        )
        records = F.transform(maps, lambda m: F.struct(*[m.getItem(f).alias(f) for f in fields])).cast(T.ArrayType(TEXT_DETAIL_TYPE))
        return F.struct(
            F.when(~blank & reason.isNull(), records).alias("records"),
            reason.isNull().alias("ok"),
            reason.alias("reason"),
        )

    # A lambda's argument is computed once, however often the checks use it.
    return F.transform(F.array(F.when(F.size(held) == 1, held[0])), checked)[0]
