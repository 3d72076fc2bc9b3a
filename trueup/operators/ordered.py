"""Skew-tolerant lag and running totals per key.

A window function sorts all rows of a key in a single task. These operators first split the order
column into quantile ranges, called blocks. The window is then partitioned by key and block, and
only one or two rows per block are needed to carry values across block boundaries.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueup.operators.totals import union_all
from trueup.session import shuffle_partitions

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 4096
_BUCKETS_PER_BLOCK = 4


def _block_count(df: DataFrame) -> int:
    return min(shuffle_partitions(df.sparkSession) * _BLOCKS_PER_PARTITION, _MAX_BLOCKS)


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with more rows than one block, plus a few false positives.

    Rows are counted per hash bucket, so the collected result is bounded at any key cardinality.
    """
    num_blocks = _block_count(df)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_blocks * _BUCKETS_PER_BLOCK))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    block_size = sum(bucket_sizes.values()) / num_blocks
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > block_size]
    )


def _with_block_ids(
    df: DataFrame, order_col: str, spread_like: DataFrame | None = None
) -> DataFrame:
    """Add ``_block``, non-decreasing in ``order_col``. Split points do not affect correctness."""
    num_blocks = _block_count(df)
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    reference_df = df if spread_like is None else spread_like
    quantiles = sorted(
        set(reference_df.approxQuantile(order_col, probabilities, 0.25 / num_blocks))
    ) or [0.0]
    splits = [float("-inf"), *quantiles, float("inf")]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="_block").transform(
        df
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    *,
    opening: DataFrame,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``: the preceding row's ``value_col`` within the key, ordered by ``order_col``.

    Only hot keys are split into blocks, which costs an extra shuffle. Rows of all other keys are
    shuffled once.

    Args:
        order_col: A non-null numeric column that is unique within a key.
        opening: At most one row per key, with the initial ``value_col`` preceding its first row.
        spread_like: A cheaper table used to estimate the ``keys`` and ``order_col`` distributions.
    """
    reference_df = df if spread_like is None else spread_like
    is_hot = _is_hot_key(reference_df, keys)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    hot_df = _with_block_ids(
        df.filter(is_hot), order_col, reference_df.filter(is_hot)
    ).withColumns(
        {
            "previous": F.lag(value_col).over(block_window),
            "_opens_block": F.lag(order_col).over(block_window).isNull(),
            "_closes_block": F.lead(order_col).over(block_window).isNull(),
        }
    )
    # A key's block boundary rows share one window partition (null ``_lane``); interior rows stay
    # partitioned by block. All rows of an unsplit key fall in a single window partition.
    has_previous = ~F.col("_opens_block")
    is_interior = has_previous & ~F.col("_closes_block")
    hot_df = hot_df.withColumn("_lane", F.when(is_interior, F.col("_block")))
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(
        F.asc_nulls_first(order_col)
    )
    previous = F.when(has_previous, F.col("previous")).otherwise(
        F.lag(value_col).over(boundary_window)
    )
    return (
        union_all(hot_df, df.filter(~is_hot), opening.select(*keys, value_col))
        .withColumn("previous", previous)
        .filter(F.isnotnull(order_col))
        .drop("_block", "_lane", "_opens_block", "_closes_block")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    *,
    opening: DataFrame,
) -> DataFrame:
    """Add ``running_total``: the key's opening total plus the inclusive cumulative ``value_col``.

    Args:
        order_col: A numeric column, unique within a key. It and ``value_col`` must be non-null.
        opening: At most one row per key, with the ``running_total`` before its first row. It is
            inner joined, so keys missing from it are dropped and its other columns are added.
    """
    df = _with_block_ids(df, order_col)
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.col("running_total")
    block_offsets_df = (
        df.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias("_block_total"))
        .join(opening, list(keys))
        .withColumn(
            "running_total",
            total + F.zeroifnull(F.sum("_block_total").over(preceding_blocks_window)),
        )
    )
    return (
        df.join(block_offsets_df, [*keys, "_block"])
        .withColumn("running_total", total + F.sum(value_col).over(block_window))
        .drop("_block", "_block_total")
    )
