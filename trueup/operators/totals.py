"""Aggregations that combine map-side, so each task shuffles only one row for a hot key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the original name."""
    return [F.sum(column).alias(column) for column in columns]


def ones_column(name: str) -> Column:
    """Return a column of ones that can be summed to count rows."""
    return F.lit(1).alias(name)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks in chunks."""
    remaining_counts = F.explode(
        F.sequence(count_col, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    )
    chunk = F.array_repeat(
        F.lit(True), F.least("_left", F.lit(_COPIES_PER_CHUNK)).cast("int")
    )
    chunks_df = df.withColumn("_left", remaining_counts).hint("rebalance")
    return chunks_df.withColumn("_left", F.explode(chunk)).drop("_left")


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum every non-key column per key.

    This replaces one aggregation per input and a full outer join of the results with a single
    shuffle. A sum is null when no input has a value for the key.
    """
    combined_df = union_all(*dfs)
    return combined_df.groupBy(*keys).agg(
        *sum_columns(name for name in combined_df.columns if name not in keys)
    )


def get_latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest ``order_col`` per key. Tied rows must be exact duplicates.

    Aggregating each column separately, rather than as one struct, lets fixed-width rows use a hash
    aggregate. Unlike a window, this never sends all rows of a key to a single task.
    """
    value_cols = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(F.max_by(name, order_col).alias(name) for name in value_cols)
    )
