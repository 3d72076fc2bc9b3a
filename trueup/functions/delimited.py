"""Strict parsing of CSV lines.

Spark's CSV reader tolerates misplaced quotes and missing fields. Backup data must not be silently
repaired, so these expressions accept only the exact format and return null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_UTC_TIME = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\+00\z"


def split_fields(line: Column) -> Column:
    """Split ``line`` into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), raw_fields
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape ``field``. Return null for an empty field, quoted or not."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def read_utc_time(text: Column) -> Column:
    """The instant written exactly like ``2024-05-04 02:47:13.056079+00``, or null."""
    return F.when(text.rlike(_UTC_TIME), text.try_cast("timestamp"))
