"""Dry runs of the individual counter recalculation and cleanup steps."""

from pyspark.sql import DataFrame, SparkSession

from trueup.operators.totals import union_all
from trueup.plans import cleanup
from trueup.plans import counters as plan
from trueup.sources.inputs import read_table, read_tables
from trueup.sources.schemas import ENTITY_COUNTERS, IMAGES


def _read_counters_and_counts(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    counters, images = read_tables(spark, input_dir, ENTITY_COUNTERS, IMAGES)
    return counters, plan.count_images(images)


def space_image_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count images per customer and space, including groups with a null key."""
    return plan.count_images(read_table(spark, input_dir, IMAGES))


def entity_counter_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return space counters with drift or no images, sorted by customer and scope string."""
    spaces = plan.recount_spaces(*_read_counters_and_counts(spark, input_dir))
    return plan.drift_report(spaces).orderBy(*plan.SPACE_COUNTER_KEY)


def entity_counters_upserted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the counter table after the space counter upsert, before the customer rollup."""
    counters, image_counts = _read_counters_and_counts(spark, input_dir)
    spaces = plan.to_counters_table(plan.recount_spaces(counters, image_counts))
    return union_all(spaces, counters.filter(~plan.is_space_counter()))


def customer_image_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the counter table with spaces recounted and rolled up into the customer counters."""
    return plan.to_counters_table(
        plan.recalculate(*_read_counters_and_counts(spark, input_dir))
    )


def customer_counter_deletion_candidates(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Return the customer counters that cleanup would delete, sorted by counted customer ID."""
    stale = cleanup.stale_customer_counters(
        *_read_counters_and_counts(spark, input_dir)
    )
    return stale.select(
        "counter_scope", "customer_id", plan.COUNTED_CUSTOMER_ID
    ).orderBy(plan.COUNTED_CUSTOMER_ID, "counter_scope", "customer_id")


def space_counter_deletion_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the space counters that cleanup would delete, sorted by customer and scope string."""
    stale = cleanup.stale_space_counters(*_read_counters_and_counts(spark, input_dir))
    return stale.select(*plan.SPACE_COUNTER_KEY).orderBy(*plan.SPACE_COUNTER_KEY)


def customer_counters_pruned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the counter table with only the stale customer counters removed."""
    counters, image_counts = _read_counters_and_counts(spark, input_dir)
    return cleanup.without(
        counters, cleanup.stale_customer_counters(counters, image_counts)
    )


def space_counters_pruned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the counter table with only the stale space counters removed."""
    counters, image_counts = _read_counters_and_counts(spark, input_dir)
    return cleanup.without(
        counters, cleanup.stale_space_counters(counters, image_counts)
    )
