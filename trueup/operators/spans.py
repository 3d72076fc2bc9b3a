"""Merge nearby time spans (sessionization), such as changes into bursts or days into streaks.

A span has integer columns ``first`` and ``last``, in any unit. Its other measures must use
aggregates that can be reapplied to partial results, such as ``sum`` and ``max``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueup.operators.joins import lookup_join


def _span_bounds() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], max_gap: int, *measures: Column
) -> DataFrame:
    """Merge each key's spans that are at most ``max_gap`` apart.

    Spans that start in the same ``max_gap``-wide bucket always merge, so they are pre-aggregated
    map-side. The window then processes at most one row per bucket, even for a hot key.
    """
    bucket = F.col("first") - F.pmod("first", F.lit(max_gap))
    buckets_df = spans_df.groupBy(*keys, bucket.alias("_slot")).agg(
        *_span_bounds(), *measures
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn("_opens", F.col("first") > max_previous_end + max_gap)
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(*_span_bounds(), *measures)
        .drop("_span")
    )


def extend_spans(
    existing_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    *measures: Column
) -> tuple[DataFrame, DataFrame]:
    """Merge new spans incrementally, returning the affected existing spans and their replacements.

    Existing spans more than ``max_gap`` outside the range of their key's new spans are unaffected,
    and are neither shuffled by time nor rewritten.
    """
    bounds_df = new_df.groupBy(*keys).agg(
        (F.min("first") - max_gap).alias("_from"),
        (F.max("last") + max_gap).alias("_to"),
    )
    affected_df = (
        lookup_join(existing_df, bounds_df, keys, "inner")
        .filter((F.col("last") >= F.col("_from")) & (F.col("first") <= F.col("_to")))
        .drop("_from", "_to")
    )
    return affected_df, merge_spans(
        new_df.unionByName(affected_df), keys, max_gap, *measures
    )
