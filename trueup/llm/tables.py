"""Read corpus tables and define the holdout split used for model evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema. Each operator selects the columns it needs."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_holdout() -> Column:
    """Return true for the 25% of documents that are held out from training."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
