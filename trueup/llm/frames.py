"""Scratch space for multi-step operators, plus partition-independent sampling and row numbering."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.session import set_for_block
from trueup.sources.scratch import ScratchSpace, scratch_space

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33

_STEP_SETTINGS = {
    # Each step is materialized to shared storage, after which its shuffle files are not needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space for a multi-step operator, with Spark configured to limit disk usage."""
    with set_for_block(spark, _STEP_SETTINGS), scratch_space(spark) as scratch:
        yield scratch


def sample_by_hash(df: DataFrame, key_col: str, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the smallest hashes of ``key_col``.

    Pre-filters to about twice the sample size so that each task need not send ``sample_size`` rows.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    key_hash = F.shiftrightunsigned(F.xxhash64(key_col), 1)
    return (
        df.filter(key_hash <= fraction * 2.0**63)
        .orderBy(key_hash, *df.columns)
        .limit(sample_size)
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a zero-based global row number, sorted by ``order_by``, which must have no ties.

    Unlike an unpartitioned window, this sorts in parallel. Only per-partition counts are collected.
    """
    indexed_df = scratch.keep(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_sizes = (counts.get(i, 0) for i in range(max(counts, default=0)))
    offsets = F.from_json(
        F.lit(str(list(accumulate(partition_sizes, initial=0)))), "array<bigint>"
    )
    return indexed_df.withColumn(
        output_col,
        offsets[partition_id] + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1),
    )
