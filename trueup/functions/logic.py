"""Helpers for combining conditions and making null-safe comparisons."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true where all ``columns`` are non-null."""
    return all_of(map(F.isnotnull, columns))


def is_true(condition: Column | str) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def differs(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality: null equals null and differs from any non-null value."""
    return ~F.equal_null(left, right)


def delta(left: Column | str, right: Column | str) -> Column:
    """Return ``left`` minus ``right``, treating null as 0."""
    return F.zeroifnull(left) - F.zeroifnull(right)
