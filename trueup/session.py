"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Default configuration for these jobs. Values set by the cluster or spark-submit take precedence.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Prefer shuffled hash join to sort-merge join, but only when AQE finds that the partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use the standard Parquet timestamp type, which lets readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_spark_session(builder: SparkSession.Builder) -> SparkSession:
    """Get or create a session from ``builder`` and apply defaults for unset config keys."""
    # Capturing the Python call site of every column nearly doubles the calls made to build a plan.
    spark = builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    ).getOrCreate()
    set_conf_defaults(spark, _DEFAULT_CONF)
    return spark


def set_conf_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply any ``settings`` that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def set_for_block(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set, and unset them on exit."""
    applied_keys = set_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
