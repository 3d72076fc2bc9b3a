"""Sample-based drift estimation, used to decide whether a full recalculation is needed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.operators.joins import with_match_flag
from trueup.plans.drift import is_drifted, row_drift
from trueup.plans.measures import MAIN_MEASURES, space_rows
from trueup.sources.inputs import read_tables
from trueup.sources.schemas import CUSTOMER_STORAGE, IMAGE_STORAGE, SPACE_KEY
from trueup.sources.scratch import keep

# Number of hash buckets for spaces. This bounds the broadcast size.
NUM_BUCKETS = 100_000


def _hash_bucket(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_BUCKETS))


def sample_rows(stored_rows: DataFrame, fraction: float) -> DataFrame:
    """Sample space rows, returning each distinct row with its sampled count in ``drawn``.

    Sampling is uniform and hash-based, so it is deterministic across task retries. Hashing the
    space key allows the facts to be filtered without a shuffle. Only when a space has conflicting
    rows are their measures hashed too, so that those rows are sampled independently.
    """
    distinct_rows = stored_rows.groupBy(*SPACE_KEY, *MAIN_MEASURES).agg(
        F.count("*").alias("copies")
    )
    spaces = distinct_rows.groupBy(*SPACE_KEY).agg(
        (F.max("copies") < F.sum("copies")).alias("varies")
    )
    bucket = F.when(
        F.col("is_mixed"), _hash_bucket(*SPACE_KEY, *MAIN_MEASURES)
    ).otherwise(_hash_bucket(*SPACE_KEY))
    sampled_count = F.floor(F.col("copies") * fraction + (bucket + 0.5) / NUM_BUCKETS)
    return (
        with_match_flag(distinct_rows, spaces.filter("varies"), SPACE_KEY, "is_mixed")
        .select(*SPACE_KEY, *MAIN_MEASURES, sampled_count.alias("drawn"))
        .filter(F.col("drawn") > 0)
    )


def sampled_drift_estimate(
    spark: SparkSession, input_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the proportion of stored space rows that have drifted, with its standard error.

    Only facts in the hash buckets of sampled spaces are aggregated and shuffled.
    """
    stored, assets = read_tables(spark, input_dir, CUSTOMER_STORAGE, IMAGE_STORAGE)
    stored_rows = space_rows(stored)
    sample = keep(sample_rows(stored_rows, fraction))
    buckets = sample.select(_hash_bucket(*SPACE_KEY).alias("bucket")).distinct()
    filtered_assets = assets.withColumn("bucket", _hash_bucket(*SPACE_KEY)).join(
        F.broadcast(buckets), "bucket", "left_semi"
    )
    sample_size = F.sum("drawn")
    drifted_share = (
        F.sum(F.when(is_drifted(), F.col("drawn")).otherwise(0)) / sample_size
    )
    estimate = row_drift(sample, filtered_assets).agg(
        F.zeroifnull(sample_size).alias("sampled_rows"),
        drifted_share.alias("drifted_share"),
        F.sqrt(drifted_share * (1 - drifted_share) / sample_size).alias(
            "standard_error"
        ),
    )
    return estimate.select(
        stored_rows.select(F.count("*")).scalar().alias("space_rows"), "*"
    )
