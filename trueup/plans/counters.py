"""Recalculate the image counts in the counter table.

A space counter holds the number of images in a space; its scope is the space id as a decimal
string. A customer counter holds the sum of a customer's space counters; its scope is the customer
id, and its own ``customer_id`` is a placeholder. Other counter types belong to other applications.

Recalculation produces one *outcome* row per counter, with its old and new values. The updated
table, drift report and change set are all projections of it, which keeps them consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.functions.identifiers import read_decimal_text, read_integer
from trueup.functions.logic import differs
from trueup.operators.joins import lookup_join
from trueup.operators.reconcile import roll_up, outer_join_sides
from trueup.operators.totals import ones_column, union_all, sum_by_key
from trueup.plans.assets import placed
from trueup.plans.summary import summarise
from trueup.sources.schemas import ENTITY_COUNTERS, SPACE_KEY

# The two counter types that count images.
SPACE_COUNTER = "space-images"
CUSTOMER_COUNTER = "customer-images"

COUNTER_KEY = ("counter_type", "counter_scope", "customer_id")
SPACE_COUNTER_KEY = ("customer_id", "counter_scope")

# Column holding the customer id parsed from a customer counter's scope.
COUNTED_CUSTOMER_ID = "counted_customer_id"


def is_space_counter() -> Column:
    return F.col("counter_type") == SPACE_COUNTER


def is_customer_counter() -> Column:
    return F.col("counter_type") == CUSTOMER_COUNTER


def is_other_counter() -> Column:
    return ~F.col("counter_type").isin(SPACE_COUNTER, CUSTOMER_COUNTER)


def is_changed() -> Column:
    """Check whether an outcome row differs from its stored value and needs to be written."""
    return differs("next_value", "stored_next_value")


def count_images(images: DataFrame) -> DataFrame:
    """Compute ``image_count`` per customer and space, including null keys."""
    return images.groupBy(*SPACE_KEY).agg(F.count("*").alias("image_count"))


def live_space_counters(image_counts: DataFrame) -> DataFrame:
    """Build the expected space counters from the image counts."""
    return placed(image_counts).select(
        F.lit(SPACE_COUNTER).alias("counter_type"),
        F.col("space_id").cast("string").alias("counter_scope"),
        "customer_id",
        F.col("image_count").alias("next_value"),
    )


def space_counters(counters: DataFrame) -> DataFrame:
    """Return space counters with ``space_id``, null unless the scope is a decimal space id."""
    space_id = read_decimal_text(F.col("counter_scope"))
    return counters.filter(is_space_counter()).withColumn("space_id", space_id)


def customer_counters(counters: DataFrame) -> DataFrame:
    """Return customer counters with ``counted_customer_id``, null if the scope is unparseable."""
    parsed_id = read_integer(F.col("counter_scope"))
    return counters.filter(is_customer_counter()).withColumn(
        COUNTED_CUSTOMER_ID, parsed_id
    )


def valid_customer_counters(counters: DataFrame) -> DataFrame:
    return customer_counters(counters).filter(F.isnotnull(COUNTED_CUSTOMER_ID))


def recount_spaces(counters: DataFrame, image_counts: DataFrame) -> DataFrame:
    """Compute space counter outcomes, adding missing counters and keeping those without images."""
    joined = outer_join_sides(
        SPACE_COUNTER_KEY,
        ["next_value"],
        stored=counters.filter(is_space_counter()).drop("counter_type"),
        live=live_space_counters(image_counts).drop("counter_type"),
    )
    return joined.select(
        F.lit(SPACE_COUNTER).alias("counter_type"),
        *SPACE_COUNTER_KEY,
        F.coalesce("live_next_value", "stored_next_value").alias("next_value"),
        "stored_next_value",
        F.col("has_stored").alias("is_stored"),
        F.col("live_next_value").alias("live_count"),
    )


def roll_up_customers(counters: DataFrame, spaces: DataFrame) -> DataFrame:
    """Set each customer counter in ``counters`` to the sum of its space counters in ``spaces``."""
    children = spaces.withColumnRenamed("customer_id", COUNTED_CUSTOMER_ID)
    return roll_up(
        customer_counters(counters), children, COUNTED_CUSTOMER_ID, ["next_value"]
    )


def recalculate(counters: DataFrame, image_counts: DataFrame) -> DataFrame:
    """Compute every counter's outcome by recounting spaces, then rolling them up by customer."""
    spaces = recount_spaces(counters, image_counts)
    customers = roll_up_customers(counters, spaces).drop(
        COUNTED_CUSTOMER_ID, "has_children"
    )
    others = counters.filter(is_other_counter()).withColumn(
        "stored_next_value", F.col("next_value")
    )
    return union_all(
        spaces, union_all(customers, others).withColumn("is_stored", F.lit(True))
    )


def to_counters_table(outcome: DataFrame) -> DataFrame:
    return outcome.select(*ENTITY_COUNTERS.columns)


def _filter_drifted(counters: DataFrame) -> DataFrame:
    """Return counters whose ``delta`` is nonzero or null (no images or no stored value)."""
    with_delta = counters.withColumn("delta", F.col("live_count") - F.col("next_value"))
    return with_delta.filter(differs("delta", F.lit(0)))


def drift_report(outcome: DataFrame) -> DataFrame:
    """Return the stored space counters that have drifted; ``delta`` is live minus stored."""
    space_id = F.when(
        F.isnotnull("live_count"), F.col("counter_scope").try_cast("bigint")
    )
    stored = outcome.filter(is_space_counter() & F.col("is_stored")).select(
        *SPACE_COUNTER_KEY,
        space_id.alias("space_id"),
        "live_count",
        F.col("stored_next_value").alias("next_value"),
    )
    return _filter_drifted(stored)


def customer_drift_report(counters: DataFrame, images: DataFrame) -> DataFrame:
    """Return valid customer counters that have drifted, counting images with or without a space.

    ``space_counter_sum`` shows whether the error lies in the space counters or in their rollup.
    """
    totals = sum_by_key(
        ["customer_id"],
        images.select("customer_id", ones_column("live_count")),
        counters.filter(is_space_counter()).select(
            "customer_id", F.col("next_value").alias("space_counter_sum")
        ),
    ).withColumnRenamed("customer_id", COUNTED_CUSTOMER_ID)
    return _filter_drifted(
        lookup_join(valid_customer_counters(counters), totals, [COUNTED_CUSTOMER_ID])
    ).select(
        "counter_scope",
        "customer_id",
        COUNTED_CUSTOMER_ID,
        "next_value",
        "live_count",
        "delta",
        "space_counter_sum",
    )


def build_change_set(outcome: DataFrame) -> DataFrame:
    """Return the inserts and updates needed to bring the stored table up to date."""
    return outcome.filter(is_changed()).select(
        *COUNTER_KEY,
        F.when(F.col("is_stored"), "update").otherwise("insert").alias("write_type"),
        F.col("stored_next_value").alias("old_value"),
        F.col("next_value").alias("new_value"),
    )


def summarize_outcome(outcome: DataFrame) -> DataFrame:
    """Count the counters in each category and how many were inserted or changed."""
    categories = {
        "space": is_space_counter(),
        "customer": is_customer_counter(),
        "other": is_other_counter(),
    }
    is_new = ~F.col("is_stored")
    return summarise(
        outcome, ENTITY_COUNTERS, categories, inserted=is_new, changed=is_changed()
    )


def rebuild_counters(counters: DataFrame, image_counts: DataFrame) -> DataFrame:
    """Rebuild space and customer counters from the image counts alone, preserving other types."""
    spaces = live_space_counters(image_counts)
    customers = sum_by_key(
        ["customer_id"], spaces.select("customer_id", "next_value")
    ).select(
        F.lit(CUSTOMER_COUNTER).alias("counter_type"),
        F.col("customer_id").cast("string").alias("counter_scope"),
        F.lit(0).alias("customer_id"),
        "next_value",
    )
    return union_all(spaces, customers, counters.filter(is_other_counter()))
