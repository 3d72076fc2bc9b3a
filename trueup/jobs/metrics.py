"""Aggregate drift reports into metrics and publish them to the metrics table exactly once."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.options import Options
from trueup.plans.series import (
    DATABASE_DIMENSION,
    JOB_DIMENSION,
    VERSION_DIMENSION,
    get_dimension,
)
from trueup.sources.files import HadoopFiles
from trueup.sources.parts import UNPARTITIONED
from trueup.sources.schemas import PUBLISHED_METRICS
from trueup.sources.store import Snapshot

log = logging.getLogger(__name__)


class PublishError(Exception):
    """Raised when publishing fails. The metrics remain in the committed snapshot for a retry."""


def absolute_sum(delta: str) -> Column:
    """Sum absolute values so that opposite errors do not cancel out. Returns 0 for no drift."""
    return F.zeroifnull(F.sum(F.abs(delta)))


def null_count(delta: str) -> Column:
    return F.count_if(F.isnull(delta))


@dataclass(frozen=True)
class Metric:
    """A metric computed by applying ``aggregate`` to one ``column`` of a report."""

    name: str
    unit: str
    column: str
    aggregate: Callable[[str], Column] = absolute_sum


def compute_metrics(
    report_df: DataFrame, metrics: Sequence[Metric], job_name: str, options: Options
) -> DataFrame | None:
    """Return one row per metric, ready to publish, or None if metrics are disabled."""
    settings = options.metrics
    if not settings.enabled:
        return None
    metric_structs = (
        F.struct(
            F.lit(settings.names.get(metric.name, metric.name)).alias("metric_name"),
            F.lit(metric.unit).alias("metric_unit"),
            metric.aggregate(metric.column).alias("metric_value"),
        )
        for metric in metrics
    )
    dimensions = F.arrays_zip(
        F.lit([DATABASE_DIMENSION, VERSION_DIMENSION, JOB_DIMENSION]),
        F.lit([settings.database_name, settings.app_version, job_name]),
    )
    return report_df.select(F.inline(F.array(*metric_structs))).withColumns(
        {
            "published_at": F.lit(options.run_time),
            "dimensions": dimensions.cast(
                PUBLISHED_METRICS.schema["dimensions"].dataType
            ),
            "namespace": F.lit(settings.namespace),
            "run_id": F.lit(options.run_id).cast("string"),
            "dry_run": F.lit(options.dry_run),
        }
    )


class MetricsTable:
    """An append-only Parquet table with one partition directory per publication.

    It shares the schema of the ``published_metrics`` input, so the monitoring reports and the
    alarm stream can read what the jobs publish.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def has(self, snapshot: Snapshot) -> bool:
        """Return whether the metrics committed with ``snapshot`` have been published."""
        return "metrics" in snapshot.written and self._files().exists(
            self._path(snapshot)
        )

    def publish(self, snapshot: Snapshot) -> None:
        """Append the metrics committed with ``snapshot``. The write is atomic and idempotent."""
        try:
            write_fn = snapshot.read("metrics").write.mode("append").parquet
            if self._files().create_once(self._path(snapshot), write_fn):
                log.info("published the metrics of %s", snapshot.label)
        except (OSError, Py4JError, PySparkException) as error:
            raise PublishError(f"cannot publish metrics to {self._folder}") from error

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the metrics published for ``snapshot``, with dimensions flattened into columns."""
        metrics_df = (
            self._spark.read.schema(PUBLISHED_METRICS.schema).parquet(
                self._path(snapshot)
            )
            if self.has(snapshot)
            else PUBLISHED_METRICS.empty(self._spark)
        )
        return metrics_df.select(
            "metric_name",
            "metric_unit",
            "metric_value",
            get_dimension(DATABASE_DIMENSION).alias("database_name"),
            get_dimension(VERSION_DIMENSION).alias("app_version"),
            get_dimension(JOB_DIMENSION).alias("recalculator_name"),
        )

    def _files(self) -> HadoopFiles:
        """Open the file system lazily, so that an outage cannot prevent a job from committing."""
        return HadoopFiles(self._spark, self._folder)

    def _path(self, snapshot: Snapshot) -> str:
        """Build a unique partition path. The label alone may collide across databases."""
        data_dir = snapshot.layouts["metrics"].folders[UNPARTITIONED]
        return f"{self._folder}/publication={snapshot.label}.{data_dir}"
