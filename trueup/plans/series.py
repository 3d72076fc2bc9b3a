"""Read published metrics as time series, one per database and metric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.operators.hints import with_columns_no_pushdown

# Dimensions attached to every published metric.
DATABASE_DIMENSION = "DATABASE_NAME"
VERSION_DIMENSION = "APP_VERSION"
JOB_DIMENSION = "RECALCULATOR_NAME"

SERIES = ("database_name", "metric_name")


def get_dimension(name: str) -> Column:
    """Return the value of the first dimension called ``name``, or null if there is none."""
    position = F.array_position("dimensions.dimension_name", name).cast("int")
    return F.get("dimensions.dimension_value", position - 1)


def with_database_name(metrics: DataFrame) -> DataFrame:
    """Add ``database_name`` from the dimensions, dropping metrics that have none."""
    enriched = with_columns_no_pushdown(
        metrics, database_name=get_dimension(DATABASE_DIMENSION)
    )
    return enriched.filter(F.isnotnull("database_name"))


def data_points(metrics: DataFrame) -> DataFrame:
    """Deduplicate metrics by series and timestamp, keeping the maximum value."""
    return (
        with_database_name(metrics)
        .groupBy(*SERIES, "published_at")
        .agg(F.max("metric_value").alias("metric_value"))
    )
