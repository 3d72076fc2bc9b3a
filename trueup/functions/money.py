"""Convert prices to integer cents so that sums are exact and order-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PRICE = 1e12


def cents(price: Column) -> Column:
    """Convert ``price`` to cents, rounding half away from zero; null if NaN or out of range."""
    scaled = price * 100
    truncated = scaled.cast("bigint")
    # Casts truncate, so casting twice the fractional part gives the rounding carry. round() would
    # return the same result but allocates a BigDecimal for every row.
    carry = ((scaled - truncated) * 2).cast("bigint")
    return F.when(F.abs(price) <= MAX_PRICE, truncated + carry)
