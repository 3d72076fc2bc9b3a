"""Apply the change data capture (CDC) feed to the storage facts.

Events can arrive late, out of order or more than once. Only ``change_id`` reliably orders an
asset's changes, and rows with the same ``change_id`` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.functions.logic import delta
from trueup.operators.totals import get_latest_by_key
from trueup.sources.schemas import IMAGE_STORAGE, SIZE_COLUMNS, SPACE_KEY


def is_change_type(change_type: str) -> Column:
    return F.col("change_type") == change_type


def net_effect(measure: str) -> Column:
    """Return the delta that a change applies to ``measure`` for its space."""
    if measure == "image_count":
        effect = (
            F.when(is_change_type("insert"), 1)
            .when(is_change_type("delete"), -1)
            .otherwise(0)
        )
    else:
        effect = delta(f"new_sizes.{measure}", f"old_sizes.{measure}")
    return effect.alias(measure)


def deduplicate_changes(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``change_id`` and ``columns``, then deduplicate. Only these columns are shuffled."""
    return changes.select("change_id", *columns).distinct()


def to_asset_states(changes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the asset state after each change. Deleted assets have null sizes."""
    is_deleted = is_change_type("delete")
    return changes.select(
        "asset_id",
        *SPACE_KEY,
        *(
            F.when(~is_deleted, F.col(f"new_sizes.{size}")).alias(size)
            for size in SIZE_COLUMNS
        ),
        F.col("changed_at").alias("last_checked"),
        is_deleted.alias("is_deleted"),
        F.col("change_id").alias("last_change_id"),
        *extra_cols,
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each changed asset."""
    return get_latest_by_key(to_asset_states(changes), ["asset_id"], "last_change_id")


def changed_assets(changes: DataFrame) -> DataFrame:
    return changes.select("asset_id").distinct()


def merge_changes(image_storage: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the storage facts as upserts and deletes. The merge is idempotent."""
    unchanged = image_storage.join(changed_assets(changes), "asset_id", "left_anti")
    upserts = get_latest_states(changes).filter(~F.col("is_deleted"))
    return unchanged.unionByName(upserts.select(*IMAGE_STORAGE.columns))
