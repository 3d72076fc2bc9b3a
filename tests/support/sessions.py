"""Local Spark sessions for the tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from trueup.session import set_conf_defaults

_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
    "spark.sql.shuffle.partitions": "8",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@contextmanager
def local_session(
    folder: Path, settings: Mapping[str, str] = {}
) -> Iterator[SparkSession]:
    with SparkSession.builder.config(
        map={**_SETTINGS, **settings}
    ).getOrCreate() as spark:
        if spark.conf.get("spark.checkpoint.dir", None) is None:
            spark.sparkContext.setCheckpointDir(str(folder))
        yield spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``values`` to the session config. The keys must not already be set."""
    applied_keys = set_conf_defaults(spark, values)
    assert applied_keys == list(values)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
