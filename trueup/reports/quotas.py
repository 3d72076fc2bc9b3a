"""Report on how drift affects quotas, which are enforced against the stored totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.operators.joins import lookup_join
from trueup.plans.assets import placed
from trueup.plans.measures import total_rows
from trueup.sources.inputs import read_tables
from trueup.sources.schemas import CUSTOMER_STORAGE, IMAGE_STORAGE, STORAGE_POLICIES


def _is_over_quota(prefix: str) -> Column:
    exceeds_max_images = F.col(f"{prefix}_images") > F.col("max_images")
    exceeds_max_bytes = F.col(f"{prefix}_bytes") > F.col("max_image_bytes")
    return exceeds_max_images | exceeds_max_bytes


def quota_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customers that are over quota by their stored totals, their live totals, or both.

    ``wrongly_blocked`` customers have uploads rejected despite being within quota. ``undetected``
    customers are over quota, but their stored totals do not show it.
    """
    assets, stored, policies = read_tables(
        spark, input_dir, IMAGE_STORAGE, CUSTOMER_STORAGE, STORAGE_POLICIES
    )
    live_usage = (
        placed(assets)
        .groupBy("customer_id")
        .agg(F.count("*").alias("live_images"), F.sum("image_size").alias("live_bytes"))
    )
    totals_with_limits = lookup_join(
        total_rows(stored), policies, ["storage_policy"], "inner"
    ).withColumnsRenamed({"image_count": "stored_images", "image_size": "stored_bytes"})
    usage_cols = ["stored_images", "stored_bytes", "live_images", "live_bytes"]
    stored_over_quota = _is_over_quota("stored")
    live_over_quota = _is_over_quota("live")
    verdict = (
        F.when(stored_over_quota & live_over_quota, "over")
        .when(stored_over_quota, "wrongly_blocked")
        .when(live_over_quota, "undetected")
    )
    return (
        lookup_join(totals_with_limits, live_usage, ["customer_id"])
        .fillna(0, usage_cols)
        .select("customer_id", "storage_policy", *usage_cols, verdict.alias("verdict"))
        .filter(F.isnotnull("verdict"))
    )
