"""Store tables as immutable Parquet directories, one per table or one per partition."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from trueup.session import set_for_block
from trueup.sources.buckets import read_bucketed, write_bucketed
from trueup.sources.files import HadoopFiles
from trueup.sources.schemas import Table

UNPARTITIONED = "whole"
_PARTITION_COLUMN = "part"

# Even small files have a fixed write overhead, so stop AQE from coalescing the write into one task.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


@dataclass(frozen=True)
class PartitionOverwrite:
    """A dynamic partition overwrite with ``rows``, partitioned by the ``number`` expression.

    Partitions in ``replaced`` are dropped if they receive no rows. Other partitions are unchanged.
    """

    rows: DataFrame
    number: Column
    replaced: Collection[int] = ()
    rebalance: bool = True


@dataclass(frozen=True)
class BucketedTable:
    """A full table, bucketed by ``key`` to avoid shuffling it in joins on that key."""

    rows: DataFrame
    key: str
    buckets: int


TableContent = DataFrame | PartitionOverwrite | BucketedTable


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, directories (keyed by partition or ``UNPARTITIONED``) and bucket spec."""

    schema: dict
    folders: dict[str, str]
    bucketing: Sequence[str | int] = ()


class TableFolders:
    """Reads and writes table directories under a common parent."""

    def __init__(self, spark: SparkSession, fs: HadoopFiles, folder: str):
        self.folder = folder
        self._spark = spark
        self._files = fs

    def load(
        self, layout: TableLayout, partitions: Collection[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(layout.schema)
        selected_partitions = (
            layout.folders if partitions is None else set(map(str, partitions))
        )
        paths = [
            f"{self.folder}/{path}"
            for key, path in layout.folders.items()
            if key in selected_partitions
        ]
        if not paths:
            return Table("", schema).empty(self._spark)
        if layout.bucketing:
            return read_bucketed(self._spark, *paths, schema, *layout.bucketing)
        return self._spark.read.schema(schema).parquet(*paths)

    def save(
        self, prefix: str, content: TableContent, previous_layout: TableLayout | None
    ) -> TableLayout:
        """Write a full table or updated partitions to a new directory and return the new layout."""
        dir_name = f"{prefix}-{uuid.uuid4().hex}"
        folder = f"{self.folder}/{dir_name}"
        if isinstance(content, DataFrame):
            content.write.parquet(folder)
            return TableLayout(content.schema.jsonValue(), {UNPARTITIONED: dir_name})
        schema = content.rows.schema.jsonValue()
        if isinstance(content, BucketedTable):
            key, num_buckets = content.key, content.buckets
            write_bucketed(
                content.rows.repartition(num_buckets, key), folder, key, num_buckets
            )
            return TableLayout(schema, {UNPARTITIONED: dir_name}, [key, num_buckets])
        df = content.rows.withColumn(_PARTITION_COLUMN, content.number)
        if content.rebalance:
            # Write one file per small partition and split large partitions across tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        with set_for_block(df.sparkSession, _PARALLEL_WRITE_CONF):
            df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        partition_dirs = dict(previous_layout.folders) if previous_layout else {}
        for partition_id in content.replaced:
            partition_dirs.pop(str(partition_id), None)
        for partition in self._files.names(folder):
            partition_dirs[partition.removeprefix(f"{_PARTITION_COLUMN}=")] = (
                f"{dir_name}/{partition}"
            )
        return TableLayout(schema, partition_dirs)
