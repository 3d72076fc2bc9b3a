"""Estimate the bytes missing from the storage totals because of unmeasured images.

Within a media type, size is roughly proportional to pixel count. The model is therefore a lookup
table of average bytes per pixel by media type, or bytes per asset when there are no dimensions. It
uses the geometric mean, which is robust to a few very large files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import is_true
from trueup.jobs.runner import Job, Run
from trueup.models.holdout import is_holdout
from trueup.operators.joins import lookup_join
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.plans.assets import placed
from trueup.sources.schemas import IMAGE_STORAGE, IMAGES, SPACE_KEY
from trueup.sources.store import Transaction, Snapshot

_CATEGORY_COLUMNS = ("media_kind", "has_pixels")

# Logarithms are quantized to integer multiples of this step, so sums are independent of row order.
_LOG_STEP = 1e-4


def _has_role(role: str) -> Column:
    return F.col("row_role") == role


def build_image_features(images: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Return each image with its category, size ``units``, ``measured_size`` and ``row_role``."""
    measured_df = image_storage.filter(F.col("image_size") >= 0).select(
        "asset_id", F.col("image_size").alias("measured_size")
    )
    width = F.col("width").cast("bigint")
    height = F.col("height")
    has_pixels = is_true((width > 0) & (height > 0))
    role = (
        F.when(F.isnull("measured_size"), "unmeasured")
        .when(is_holdout(), "held_out")
        .otherwise("training")
    )
    features_df = images.select(
        "asset_id",
        *SPACE_KEY,
        F.lower("media_type").alias("media_kind"),
        has_pixels.alias("has_pixels"),
        F.when(has_pixels, width * height).otherwise(1).alias("units"),
    )
    return features_df.join(measured_df, "asset_id", "left").withColumn(
        "row_role", role
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Fit the model: per category, count the ``examples`` and sum their log bytes per unit.

    Zero-byte stubs are excluded because they carry no information about real file sizes.
    """
    size = F.col("measured_size")
    log_steps = F.rint(F.ln(size / F.col("units")) / _LOG_STEP).cast("bigint")
    return (
        training_df.filter(size > 0)
        .groupBy(*_CATEGORY_COLUMNS)
        .agg(F.count("*").alias("examples"), F.sum(log_steps).alias("log_steps"))
    )


def estimate_sizes(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``estimated_size``, falling back to the global rate for unseen media types."""
    has_pixels = F.col("has_pixels")
    log_steps = F.col("log_steps")
    num_examples = F.col("examples")
    per_pixel, per_asset = (
        model_df.select(
            F.sum(F.when(condition, log_steps)) / F.sum(F.when(condition, num_examples))
        ).scalar()
        for condition in (has_pixels, ~has_pixels)
    )
    mean_log_steps = F.coalesce(
        log_steps / num_examples, F.when(has_pixels, per_pixel).otherwise(per_asset)
    )
    size = F.zeroifnull(F.col("units") * F.exp(mean_log_steps * _LOG_STEP))
    return lookup_join(features_df, model_df, _CATEGORY_COLUMNS).select(
        *features_df.columns, size.alias("estimated_size")
    )


def evaluate_model(estimates_df: DataFrame) -> DataFrame:
    """Compute the median relative error on holdout images with dimensions and a positive size."""
    size = F.col("measured_size")
    relative_error = F.abs(F.col("estimated_size") / size - 1)
    return estimates_df.filter(
        _has_role("held_out") & F.col("has_pixels") & (size > 0)
    ).agg(
        F.count("*").alias("held_out_images"),
        F.percentile_approx(relative_error, 0.5, 1000).alias("median_error"),
    )


def unmeasured_bytes(estimates_df: DataFrame) -> DataFrame:
    """Count the unmeasured images in each space and sum their estimated sizes."""
    return (
        placed(estimates_df.filter(_has_role("unmeasured")))
        .groupBy(*SPACE_KEY)
        .agg(
            F.count("*").alias("unmeasured_images"),
            F.sum(F.rint("estimated_size")).alias("estimated_bytes"),
        )
    )


def _read_estimates(snapshot: Snapshot) -> DataFrame:
    """Compute estimates on read, which is far cheaper than writing every image a second time."""
    return estimate_sizes(snapshot.read("described_images"), snapshot.read("model"))


def _train_and_estimate(
    draft: Transaction, _: Options, images: DataFrame, assets: DataFrame
) -> None:
    draft.write(described_images=build_image_features(images, assets))
    draft.write(model=fit(draft.read("described_images").filter(_has_role("training"))))
    estimates_df = _read_estimates(draft)
    draft.write(
        unmeasured_bytes=unmeasured_bytes(estimates_df),
        quality=evaluate_model(estimates_df),
    )


ESTIMATION_JOB = Job(
    "missing_size_estimates", (IMAGES, IMAGE_STORAGE), _train_and_estimate
)


def missing_size_estimates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Estimate the size of every image from its media type and pixel count.

    Also commits the model, its holdout metrics and the unmeasured bytes per space.
    """
    estimates_df = _read_estimates(
        Run(spark, input_dir, output_dir, options).execute(ESTIMATION_JOB)
    )
    return estimates_df.select(
        "asset_id", "row_role", "measured_size", "estimated_size"
    )
