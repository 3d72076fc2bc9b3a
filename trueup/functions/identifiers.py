"""Parse numeric ids stored as strings: counter scopes and the leading segments of an asset id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In a Java regex, \s and \d match only ASCII, and \z, unlike $, rejects a trailing newline.
_INTEGER = r"^\s*[+-]?\d+\s*\z"


def read_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null instead of failing on invalid input.

    Accepts a sign, leading zeros and surrounding ASCII whitespace. The regex is checked first
    because a plain cast also accepts control characters around the digits.
    """
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def read_decimal_text(text: Column) -> Column:
    """Parse an integer in canonical decimal form (``'7'``, but not ``'07'``), or return null."""
    parsed = text.try_cast("bigint")
    return F.when(parsed.cast("string") == text, parsed)


def extract_customer_id(asset_id: Column) -> Column:
    """Return the customer id from a ``customer/space/name`` asset id, or null if invalid."""
    return read_integer(F.substring_index(asset_id, "/", 1))


def extract_space_id(asset_id: Column) -> Column:
    """Return the space id from a ``customer/space/name`` asset id, or null if invalid.

    Unlike ``split``, this avoids scanning the name segment, which makes up most of the id.
    """
    space_segment = F.substring_index(F.substring_index(asset_id, "/", 2), "/", -1)
    return F.when(asset_id.contains("/"), read_integer(space_segment))
