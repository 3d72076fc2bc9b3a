"""Consistency checks for mismatches between fact tables, which recalculation cannot fix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import any_of, delta, differs
from trueup.operators.joins import with_match_flag
from trueup.operators.reconcile import outer_join_sides
from trueup.operators.totals import ones_column, sum_by_key
from trueup.plans.assets import sum_adjuncts_by_asset, is_hosted, placed, with_id_keys
from trueup.plans.counters import space_counters
from trueup.plans.measures import space_rows
from trueup.sources.inputs import read_tables
from trueup.sources.schemas import (
    ADJUNCTS,
    CUSTOMER_STORAGE,
    ENTITY_COUNTERS,
    IMAGE_STORAGE,
    IMAGES,
    SPACE_KEY,
)


def counter_storage_crosscheck(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return spaces whose image counts differ across the two fact and two aggregate tables.

    Where ``facts_agree`` is true, running both recalculations reconciles all four counts.
    """
    images, assets, counters, stored = read_tables(
        spark, input_dir, IMAGES, IMAGE_STORAGE, ENTITY_COUNTERS, CUSTOMER_STORAGE
    )
    counts = sum_by_key(
        SPACE_KEY,
        placed(images).select(*SPACE_KEY, ones_column("image_rows")),
        placed(assets).select(*SPACE_KEY, ones_column("storage_rows")),
        placed(space_counters(counters)).select(
            *SPACE_KEY, F.col("next_value").alias("counter_value")
        ),
        space_rows(stored).select(
            *SPACE_KEY, F.col("image_count").alias("stored_images")
        ),
    ).fillna(0)
    count_cols = [name for name in counts.columns if name not in SPACE_KEY]
    return counts.filter(F.least(*count_cols) < F.greatest(*count_cols)).withColumn(
        "facts_agree", F.col("image_rows") == F.col("storage_rows")
    )


def asset_storage_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return images with no storage row, orphaned storage rows, and space key mismatches."""
    images, assets = read_tables(spark, input_dir, IMAGES, IMAGE_STORAGE)
    problem = (
        F.when(~F.col("has_storage"), "no_storage")
        .when(~F.col("has_image"), "no_image")
        .when(
            any_of(differs(f"image_{key}", f"storage_{key}") for key in SPACE_KEY),
            "key_differs",
        )
    )
    key_cols = (f"{side}_{key}" for side in ("image", "storage") for key in SPACE_KEY)
    return (
        outer_join_sides(["asset_id"], SPACE_KEY, image=images, storage=assets)
        .select("asset_id", problem.alias("problem"), *key_cols, "image_size")
        .filter(F.isnotnull("problem"))
    )


def orphan_adjuncts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return asset IDs that have hosted adjuncts but no image.

    The storage job uses only the space encoded in the ID, so these adjuncts are ``still_counted``
    as long as that space has at least one image storage row.
    """
    adjuncts, images, assets = read_tables(
        spark, input_dir, ADJUNCTS, IMAGES, IMAGE_STORAGE
    )
    orphans = (
        adjuncts.filter(is_hosted() & F.isnotnull("asset_id"))
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("hosted_adjuncts"),
            F.sum("adjunct_size").alias("hosted_bytes"),
        )
        .join(images, "asset_id", "left_anti")
    )
    return with_match_flag(
        with_id_keys(orphans), placed(assets), SPACE_KEY, "still_counted"
    ).drop(*SPACE_KEY)


def adjunct_size_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return assets whose recorded adjunct size differs from the sum of their hosted adjuncts.

    The storage job uses the recorded size without validating it. Duplicate adjunct rows refer to
    the same file and are counted once.
    """
    assets, adjuncts = read_tables(spark, input_dir, IMAGE_STORAGE, ADJUNCTS)
    return (
        assets.join(sum_adjuncts_by_asset(adjuncts), "asset_id", "left")
        .fillna(0, ["hosted_adjuncts", "live_size"])
        .select(
            "asset_id",
            *SPACE_KEY,
            "hosted_adjuncts",
            F.col("adjunct_size").alias("recorded_size"),
            "live_size",
            delta("adjunct_size", "live_size").alias("delta"),
        )
        .filter(F.col("delta") != 0)
    )
