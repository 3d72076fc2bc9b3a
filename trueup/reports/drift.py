"""Reports on the distribution, patterns and growth rate of drift in the storage totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions.times import days_between
from trueup.options import DEFAULT_RUN_TIME
from trueup.plans.drift import is_drifted, row_drift, space_drift
from trueup.plans.measures import MEASURES, asset_facts, space_facts, space_rows
from trueup.sources.inputs import read_tables
from trueup.sources.schemas import ADJUNCTS, CUSTOMER_STORAGE, IMAGE_STORAGE, SPACE_KEY

# Measures in signature order, one character per measure.
SIGNATURE_MEASURES = (
    "image_count",
    "image_size",
    "thumbnail_size",
    "adjunct_count",
    "adjunct_size",
)


def _load_space_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    stored, assets = read_tables(spark, input_dir, CUSTOMER_STORAGE, IMAGE_STORAGE)
    return space_drift(stored, asset_facts(assets))


def _positive_sum(column: Column) -> Column:
    return F.sum(F.greatest(column, F.lit(0)))


def _image_size_drift() -> Column:
    return F.sum(F.abs("image_size_delta")).alias("image_size_drift")


def _sign_symbol(delta: Column) -> Column:
    return F.when(delta > 0, "+").when(delta < 0, "-").otherwise("=")


def _age_bucket(days: Column) -> Column:
    return (
        F.when(days.isNull(), "never")
        .when(days < 7, "week")
        .when(days < 30, "month")
        .when(days < 90, "quarter")
        .otherwise("older")
    )


def drift_by_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum drift per customer, separating positive and negative deltas so they do not cancel."""
    count_delta = F.col("image_count_delta")
    size_delta = F.col("image_size_delta")
    return (
        _load_space_drift(spark, input_dir)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("spaces"),
            F.count_if(is_drifted()).alias("drifted_spaces"),
            _positive_sum(count_delta).alias("images_overstated"),
            _positive_sum(-count_delta).alias("images_understated"),
            _positive_sum(size_delta).alias("bytes_overstated"),
            _positive_sum(-size_delta).alias("bytes_understated"),
        )
    )


def top_drifted_spaces(
    spark: SparkSession, input_dir: str, how_many: int = 100
) -> DataFrame:
    """Return the top spaces by absolute image size drift, with each one's share of the total."""
    drifted = (
        _load_space_drift(spark, input_dir)
        .select(
            *SPACE_KEY,
            F.zeroifnull("stored_image_size").alias("stored_bytes"),
            F.zeroifnull("live_image_size").alias("live_bytes"),
            F.col("image_size_delta").alias("delta"),
        )
        .filter(F.col("delta") != 0)
    )
    abs_delta = F.abs("delta")
    sort_order = [abs_delta.desc(), *SPACE_KEY]
    top_spaces = drifted.orderBy(*sort_order).limit(how_many)
    return top_spaces.select(
        *SPACE_KEY,
        F.row_number().over(Window.orderBy(*sort_order)).alias("drift_rank"),
        "stored_bytes",
        "live_bytes",
        "delta",
        (abs_delta / drifted.select(F.sum(abs_delta)).scalar()).alias("drift_share"),
    )


def drift_signatures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group spaces by which measures are overstated (``+``), understated (``-``) or equal (``=``).

    The signature indicates the cause: a missed delete overstates the count and sizes, a missed
    insert understates them, and a missed resize affects only the sizes.
    """
    stored, *facts = read_tables(
        spark, input_dir, CUSTOMER_STORAGE, IMAGE_STORAGE, ADJUNCTS
    )
    signature = F.concat(
        *(_sign_symbol(F.col(f"{name}_delta")) for name in SIGNATURE_MEASURES)
    )
    return (
        space_drift(stored, space_facts(*facts), MEASURES)
        .groupBy(signature.alias("signature"))
        .agg(
            F.count("*").alias("spaces"),
            F.count_distinct("customer_id").alias("customers"),
            _image_size_drift(),
        )
    )


def drift_by_calculation_age(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Aggregate drift by time since a space was last calculated, to help choose a job schedule."""
    stored, assets = read_tables(spark, input_dir, CUSTOMER_STORAGE, IMAGE_STORAGE)
    row_count = F.count("*")
    drifted_count = F.count_if(is_drifted())
    return (
        row_drift(space_rows(stored), assets)
        .groupBy(
            _age_bucket(days_between("last_calculated", F.lit(run_time))).alias(
                "age_band"
            )
        )
        .agg(
            row_count.alias("space_rows"),
            drifted_count.alias("drifted_rows"),
            (drifted_count / row_count).alias("drifted_share"),
            _image_size_drift(),
        )
    )
