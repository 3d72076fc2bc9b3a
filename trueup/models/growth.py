"""Linear trend forecast of each customer's storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.options import DEFAULT_RUN_TIME
from trueup.sources.inputs import read_tables
from trueup.sources.schemas import IMAGE_STORAGE, IMAGES

TRAINING_MONTHS = 12


def month_ends(run_time: datetime) -> list[datetime]:
    """Return the exclusive ends of the last full UTC months before ``run_time``, oldest first."""
    run_time_utc = run_time.astimezone(UTC)
    current_month = run_time_utc.year * 12 + run_time_utc.month - 1
    months = range(current_month - TRAINING_MONTHS + 1, current_month + 1)
    return [datetime(month // 12, month % 12 + 1, 1, tzinfo=UTC) for month in months]


def storage_growth_forecast(
    spark: SparkSession,
    input_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    months_ahead: int = 3,
) -> DataFrame:
    """Fit a least-squares line to each customer's last twelve month-end sizes and extrapolate.

    The fit is linear in the sizes, so per-asset contributions can be summed in one pass. An asset
    present at the last ``k`` of ``n`` month ends contributes ``k / n`` of its size to the mean and
    ``6 k (n - k) / (n^3 - n)`` of it to the slope. Assets present throughout therefore contribute
    exactly zero slope.
    """
    images, assets = read_tables(spark, input_dir, IMAGES, IMAGE_STORAGE)
    cutoffs = month_ends(run_time)
    created_at = F.col("created_at")
    asset_ages_df = images.filter(created_at < cutoffs[-1]).select(
        "asset_id",
        sum((created_at < cutoff).cast("int") for cutoff in cutoffs).alias("months"),
    )
    # Sum weighted sizes as decimals to avoid overflow and any dependence on row order.
    n = TRAINING_MONTHS
    k = F.col("months")
    size = F.col("size").cast("decimal(19, 0)")
    mean = F.sum(size * k).cast("double") / n
    slope = F.sum(size * (k * (n - k))).cast("double") * 6 / (n**3 - n)
    return (
        assets.filter(F.isnotnull("customer_id"))
        .join(asset_ages_df, "asset_id")
        .withColumn("size", F.zeroifnull("image_size"))
        .groupBy("customer_id")
        .agg(
            F.sum("size").alias("current_bytes"),
            slope.alias("bytes_per_month"),
            (mean + slope * ((n - 1) / 2 + months_ahead)).alias("forecast_bytes"),
        )
    )
