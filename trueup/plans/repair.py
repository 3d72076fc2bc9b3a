"""Reconcile the storage facts with the images and adjuncts tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.functions.logic import any_of, differs, all_not_null
from trueup.operators.reconcile import prefix_columns
from trueup.plans.assets import sum_adjuncts_by_asset
from trueup.sources.schemas import IMAGE_STORAGE, SPACE_KEY

REMOVED, CHANGED = "removed", "changed"

_REPAIR_COLUMNS = (*SPACE_KEY, "adjunct_size")


def plan_repairs(
    image_storage: DataFrame, images: DataFrame, adjuncts: DataFrame
) -> DataFrame:
    """Annotate each storage row with its ``new_`` values and its ``repair`` action, if any."""
    image_keys = prefix_columns(
        images.select("asset_id", *SPACE_KEY), "image", SPACE_KEY
    )
    has_space_key = all_not_null(*(f"image_{key}" for key in SPACE_KEY))
    live_size = F.zeroifnull("live_size")
    new_values = {
        key: F.when(has_space_key, F.col(f"image_{key}")).otherwise(F.col(key))
        for key in SPACE_KEY
    }
    new_values["adjunct_size"] = F.when(
        F.isnotnull("adjunct_size") | (live_size != 0), live_size
    )
    is_changed = any_of(differs(name, value) for name, value in new_values.items())
    return (
        image_storage.join(
            image_keys.withColumn("has_image", F.lit(True)), "asset_id", "left"
        )
        .join(sum_adjuncts_by_asset(adjuncts), "asset_id", "left")
        .select(
            *IMAGE_STORAGE.columns,
            F.when(F.isnull("has_image"), REMOVED)
            .when(is_changed, CHANGED)
            .alias("repair"),
            *(
                F.when(F.col("has_image"), new_values[name]).alias(f"new_{name}")
                for name in _REPAIR_COLUMNS
            ),
        )
    )


def apply_repairs(repair_plan: DataFrame) -> DataFrame:
    return (
        repair_plan.filter(differs("repair", F.lit(REMOVED)))
        .withColumns({name: F.col(f"new_{name}") for name in _REPAIR_COLUMNS})
        .select(*IMAGE_STORAGE.columns)
    )
