"""Exact per-group medians, including for groups too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trueup.session import shuffle_partitions

# Groups of up to this many rows are never worth splitting.
SMALL_GROUP = 10_000

_SKETCH_ACCURACY = 10_000


def _with_window_median(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    return rows.withColumn(name, F.median("_value").over(Window.partitionBy(*keys)))


def _with_clamped_median(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the exact median for a small number of large groups.

    Spark's built-in median holds all of a group's distinct values in one task. To limit that, a
    quantile sketch finds two bounds guaranteed to enclose the median, and all values are clamped
    to them. This preserves the median and leaves fewer than 0.1% of the values distinct.
    """
    margin = 3 / _SKETCH_ACCURACY
    bounds_df = rows.groupBy(*keys).agg(
        F.percentile_approx(
            "_value", [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
        ).alias("_ends")
    )
    clamped = F.least(F.greatest("_value", F.col("_ends")[0]), F.col("_ends")[1])
    medians_df = (
        rows.join(F.broadcast(bounds_df), keys)
        .groupBy(*keys)
        .agg(F.median(clamped).alias(name))
    )
    return rows.join(F.broadcast(medians_df), keys)


def _with_group_stats(
    rows: DataFrame,
    keys: list[str],
    value_col: str,
    with_median: Callable[..., DataFrame],
) -> DataFrame:
    rows = with_median(
        rows.withColumn("_value", F.col(value_col).cast("double")), keys, "median"
    )
    rows = rows.withColumn("_value", F.abs(F.col("_value") - F.col("median")))
    return with_median(rows, keys, "spread").drop("_value")


def with_median_and_mad(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each key's ``group_size``, ``median`` and median absolute deviation (``spread``).

    Most groups share a single shuffle. Groups larger than an average shuffle partition take
    several passes instead of being shuffled. There are fewer such groups than partitions, which
    bounds the size of every broadcast. The keys and ``value_col`` must be non-null, and ``rows``
    should be cheap to scan more than once.
    """
    keys = list(keys)
    sizes_df = rows.groupBy(*keys).agg(F.count("*").alias("group_size"))
    total_rows, max_group_size = (
        sizes_df.agg(F.sum("group_size"), F.max("group_size")).fillna(0).first()
    )
    skew_threshold = max(
        SMALL_GROUP, total_rows / shuffle_partitions(rows.sparkSession)
    )

    def with_small_group_stats(df: DataFrame) -> DataFrame:
        sized_df = df.withColumn(
            "group_size", F.count("*").over(Window.partitionBy(*keys))
        )
        return _with_group_stats(sized_df, keys, value_col, _with_window_median)

    if max_group_size <= skew_threshold:
        return with_small_group_stats(rows)
    large_groups_df = F.broadcast(sizes_df.filter(F.col("group_size") > skew_threshold))
    return with_small_group_stats(
        rows.join(large_groups_df, keys, "left_anti")
    ).unionByName(
        _with_group_stats(
            rows.join(large_groups_df, keys), keys, value_col, _with_clamped_median
        )
    )
