"""Reconcile stored totals with recomputed ones, and roll sums up to a parent level.

Each measure ``m`` has three columns: ``stored_m`` is the value in the totals table, ``live_m`` is
the value aggregated from the fact tables, and plain ``m`` is the value to write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.operators.joins import lookup_join
from trueup.operators.totals import sum_columns


def prefix_columns(df: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({column: f"{prefix}_{column}" for column in columns})


def outer_join_sides(
    keys: Sequence[str], measures: Sequence[str], **sides: DataFrame
) -> DataFrame:
    """Full outer join two ``sides`` on ``keys``, which must be unique and non-null on each side.

    Each side ``s`` contributes the columns ``s_m`` and a flag ``has_s``. Use the flags rather than
    null checks to distinguish a missing side from a null measure.
    """
    left_df, right_df = (
        prefix_columns(df, side, [*keys, *measures]) for side, df in sides.items()
    )
    key_pairs = {key: [F.col(f"{side}_{key}") for side in sides] for key in keys}
    return (
        left_df.join(
            right_df, [left == right for left, right in key_pairs.values()], "full"
        )
        .withColumns(
            {
                **{key: F.coalesce(*pair) for key, pair in key_pairs.items()},
                **{f"has_{side}": F.isnotnull(f"{side}_{keys[0]}") for side in sides},
            }
        )
        .drop(*(f"{side}_{key}" for side in sides for key in keys))
    )


def roll_up(
    parent_df: DataFrame, child_df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Roll up child ``measures`` to each parent, keeping its original values as ``stored_m``.

    A parent without children keeps its values and has ``has_children`` false. No parent is added.
    """
    totals_df = child_df.groupBy(key).agg(
        *sum_columns(measures), F.lit(True).alias("has_children")
    )
    has_children = F.isnotnull("has_children")
    measure_exprs = {
        name: F.when(has_children, F.col(name)).otherwise(F.col(f"stored_{name}"))
        for name in measures
    }
    return lookup_join(
        prefix_columns(parent_df, "stored", measures), totals_df, [key]
    ).withColumns({**measure_exprs, "has_children": has_children})
