"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from trueup.sources.files import HadoopFiles

_SESSION_FOLDERS: dict[tuple[str, str], str] = {}
_SESSION_FOLDER_LOCK = Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without that setting a single-machine session gets a temporary folder. A cluster does not,
    because its executors could not read each other's files.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trueup-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def session_folder(spark: SparkSession) -> str:
    """Return the session's directory in shared storage. It is deleted on application exit."""
    with _SESSION_FOLDER_LOCK:
        parent_dir = shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, parent_dir)
        if cache_key not in _SESSION_FOLDERS:
            _SESSION_FOLDERS[cache_key] = HadoopFiles(
                spark, parent_dir
            ).folder_until_exit(parent_dir, "trueup")
        return _SESSION_FOLDERS[cache_key]


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new session-scoped temporary path."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{session_folder(spark)}/{uuid.uuid4().hex}"
    )


@dataclass(frozen=True)
class ScratchSpace:
    """Temporary storage for tables that are only needed until a job has written its results."""

    spark: SparkSession
    folder: str

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` for reuse, optionally partitioned to allow partition pruning.

        Parquet enables column pruning and gives Spark accurate size statistics for choosing
        broadcast joins.
        """
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a new scratch space and delete its directory and tables on exit."""
    parent_dir = session_folder(spark)
    with HadoopFiles(spark, parent_dir).temporary_folder(
        parent_dir, "scratch"
    ) as scratch_dir:
        yield ScratchSpace(spark, scratch_dir)


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``ScratchSpace.keep``, but retain it until the session ends."""
    spark = df.sparkSession
    return ScratchSpace(spark, output_folder(spark, None)).keep(df)
