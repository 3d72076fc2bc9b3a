"""Helpers for running Arrow and NumPy code in Spark tasks."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.session import set_conf_defaults

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Worker memory scales with batch size. Row sizes vary widely, so limit batches by bytes, not rows.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` as an Arrow UDF that receives batches of about 2 MB."""
    set_conf_defaults(spark, _ARROW_BATCH_CONF)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, return_type)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but block predicate pushdown so filters do not recompute the column."""
    return df.withColumn(name, F.explode(F.array(value)))


def map_batches(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to ``df`` in Arrow batches of about 2 MB."""
    set_conf_defaults(df.sparkSession, _ARROW_BATCH_CONF)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(pa.Table.from_batches([batch])).to_batches()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Like ``map_batches``, but each batch holds complete groups, sorted by the integer ``key``.

    Intended for large numbers of small groups, where per-group call overhead would dominate.
    The caller must ensure that no group is large.
    """
    set_conf_defaults(df.sparkSession, _ARROW_BATCH_CONF)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                pending.append(batch[:last_group_start])
                yield from func(pa.Table.from_batches(pending)).to_batches()
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.Table.from_batches(pending)).to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)
