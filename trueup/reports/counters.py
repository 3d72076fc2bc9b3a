"""Reports on counter errors that the counter drift report does not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import differs
from trueup.operators.joins import lookup_join
from trueup.operators.totals import ones_column, sum_by_key
from trueup.plans import counters as plan
from trueup.plans.assets import placed
from trueup.sources.inputs import read_tables
from trueup.sources.schemas import ENTITY_COUNTERS, IMAGES, SPACE_KEY


def missing_counters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the counters that are missing for spaces and customers that have images.

    The drift report is driven by the stored counters, so it never includes these.
    """
    counters, images = read_tables(spark, input_dir, ENTITY_COUNTERS, IMAGES)
    space_id_by_type = F.create_map(
        F.lit(plan.SPACE_COUNTER), "space_id", F.lit(plan.CUSTOMER_COUNTER), F.lit(None)
    )
    expected = (
        plan.count_images(images.filter(F.isnotnull("customer_id")))
        .select(
            F.explode(space_id_by_type).alias("counter_type", "space_id"),
            "customer_id",
            F.col("image_count").alias("live_count"),
        )
        .filter(plan.is_customer_counter() | F.isnotnull("space_id"))
    )
    stored_flag = ones_column("stored")
    stored_spaces = placed(plan.space_counters(counters)).select(
        "counter_type", *SPACE_KEY, stored_flag
    )
    stored_customers = plan.valid_customer_counters(counters).select(
        "counter_type",
        F.col(plan.COUNTED_CUSTOMER_ID).alias("customer_id"),
        stored_flag,
    )
    return (
        sum_by_key(
            ["counter_type", *SPACE_KEY], expected, stored_spaces, stored_customers
        )
        .filter(F.isnull("stored"))
        .drop("stored")
    )


def unrepaired_counter_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customer counters that still have drift after a recalculation, with the causes.

    The rollup includes space counters that have no images (``imageless_value``), excludes images
    with a null space (``spaceless_images``), and skips customers without space counters.
    Rerunning it fixes none of these.
    """
    counters, images = read_tables(spark, input_dir, ENTITY_COUNTERS, IMAGES)
    scope_totals = sum_by_key(
        plan.SPACE_COUNTER_KEY,
        plan.count_images(images).select(
            "customer_id",
            F.col("space_id").cast("string").alias("counter_scope"),
            "image_count",
        ),
        counters.filter(plan.is_space_counter()).drop("counter_type"),
    )
    has_space = F.isnotnull("counter_scope")
    image_count = F.col("image_count")
    customer_totals = scope_totals.groupBy(
        F.col("customer_id").alias(plan.COUNTED_CUSTOMER_ID)
    ).agg(
        F.bool_or(has_space).alias("is_rolled_up"),
        F.sum(F.when(has_space, F.coalesce(image_count, "next_value"))).alias("rollup"),
        F.sum(image_count).alias("live_count"),
        F.sum(F.when(image_count.isNull(), F.col("next_value"))).alias(
            "imageless_value"
        ),
        F.sum(F.when(~has_space, image_count)).alias("spaceless_images"),
    )
    count_cols = ["live_count", "imageless_value", "spaceless_images"]
    recalculated = F.when(F.col("is_rolled_up"), F.col("rollup")).otherwise(
        F.col("next_value")
    )
    return (
        lookup_join(
            plan.valid_customer_counters(counters),
            customer_totals,
            [plan.COUNTED_CUSTOMER_ID],
        )
        .fillna({"is_rolled_up": False, **dict.fromkeys(count_cols, 0)})
        .select(
            "counter_scope",
            "customer_id",
            plan.COUNTED_CUSTOMER_ID,
            recalculated.alias("recalculated_value"),
            *count_cols,
            "is_rolled_up",
        )
        .filter(differs("recalculated_value", "live_count"))
    )
