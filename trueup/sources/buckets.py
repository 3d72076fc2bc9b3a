"""Read and write Parquet data bucketed and sorted by a join key, so that joins avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is registered as a table just
long enough to write or open it. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write ``df`` as Parquet, bucketed and sorted by ``key``.

    Each task writes one file per bucket it has rows for, so partition ``df`` to match the buckets.
    """
    with _temp_table_name(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"trueup_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
