"""Monitoring reports built on the metrics that recalculation jobs publish for each database."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions.times import utc_date
from trueup.operators.hints import with_columns_no_pushdown
from trueup.operators.medians import with_median_and_mad
from trueup.plans.series import (
    JOB_DIMENSION,
    SERIES,
    data_points,
    get_dimension,
    with_database_name,
)
from trueup.sources.inputs import read_table
from trueup.sources.schemas import PUBLISHED_METRICS
from trueup.sources.scratch import keep


def drift_metric_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily metrics per database, with a 7-day rolling average over the days with data."""
    week_window = (
        Window.partitionBy(*SERIES)
        .orderBy(F.unix_date("metric_date"))
        .rangeBetween(-6, 0)
    )
    return (
        data_points(read_table(spark, input_dir, PUBLISHED_METRICS))
        .groupBy(*SERIES, utc_date("published_at").alias("metric_date"))
        .agg(
            F.count("*").alias("data_points"),
            F.max("metric_value").alias("max_value"),
            F.max_by("metric_value", "published_at").alias("latest_value"),
        )
        .withColumn("week_average", F.avg("max_value").over(week_window))
    )


def missed_scheduled_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date ranges in which a job published no metrics for a database.

    A failed job triggers no drift alarm, so missing runs need their own report. Each job is
    expected to run daily from its first run through the latest date on which any job published.
    """
    metrics = with_database_name(read_table(spark, input_dir, PUBLISHED_METRICS))
    job_window = Window.partitionBy("database_name", "job_name").orderBy("run_date")
    runs = (
        with_columns_no_pushdown(metrics, job_name=get_dimension(JOB_DIMENSION))
        .filter(F.isnotnull("job_name"))
        .select("database_name", "job_name", utc_date("published_at").alias("run_date"))
        .distinct()
        .withColumn("next_run", F.lead("run_date").over(job_window))
    )
    latest_date = runs.filter(F.isnull("next_run")).select(F.max("run_date")).scalar()
    return (
        runs.withColumn(
            "last_missed", F.coalesce(F.date_sub("next_run", 1), latest_date)
        )
        .filter(F.col("last_missed") > F.col("run_date"))
        .select(
            "database_name",
            "job_name",
            F.date_add("run_date", 1).alias("first_missed"),
            "last_missed",
            F.datediff("last_missed", "run_date").alias("missed_days"),
            F.isnull("next_run").alias("still_missing"),
        )
    )


def drift_metric_anomalies(
    spark: SparkSession, input_dir: str, min_points: int = 14, max_score: float = 5.0
) -> DataFrame:
    """Return runs with anomalously high drift for their database and metric.

    The score is the distance above the median in median absolute deviations (MAD). Unlike the mean
    and standard deviation, the median and MAD are robust to the outliers being detected.
    """
    points = keep(data_points(read_table(spark, input_dir, PUBLISHED_METRICS)))
    return (
        with_median_and_mad(points, SERIES, "metric_value")
        .filter(F.col("group_size") >= min_points)
        .select(
            *points.columns,
            F.col("median").alias("usual_value"),
            F.col("spread").alias("usual_spread"),
            F.try_divide(F.col("metric_value") - F.col("median"), "spread").alias(
                "score"
            ),
        )
        .filter(F.col("score") > max_score)
    )
