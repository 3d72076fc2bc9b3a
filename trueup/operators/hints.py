"""Optimizer hints and barriers that change the query plan without changing the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that each is evaluated only once per row.

    Predicate pushdown through a plain projection duplicates the expression for every reference.
    The generator used here blocks that pushdown and emits exactly one row per input row.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance heavily filtered data to avoid writing one small file per input split."""
    return df.hint("rebalance")
