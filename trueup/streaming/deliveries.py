"""Deduplicate the change feed, regardless of how often or how late a change is delivered.

Streaming ``dropDuplicates`` would shuffle all duplicates of a change to one task and keep every ID
in executor state. Instead, this module deduplicates map-side and appends the IDs to a Parquet
table partitioned by change date. Each ID is stored with its batch ID, so a retried batch ignores
the IDs written by its own failed attempt.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.operators.joins import bloom_prefilter
from trueup.sources.files import HadoopFiles
from trueup.sources.store import Transaction
from trueup.streaming.tables import day_partition

_DEDUP_KEY = ["change_id"]


def deduplicate_across_batches(txn: Transaction, changes: DataFrame) -> DataFrame:
    """Return distinct ``changes`` not seen in earlier batches. Requires a ``changed_at`` column."""
    seen_dir = f"{txn.store.folder}/seen_changes"
    batch_id = txn.notes["batch"]
    changes = changes.withColumn("day", day_partition("changed_at"))
    new_changes = changes.distinct()
    if batch_id and (seen_ids := _read_seen_ids(changes, seen_dir)):
        seen_ids = bloom_prefilter(
            seen_ids.filter(F.col("batch") < batch_id), changes, _DEDUP_KEY
        )
        new_changes = new_changes.join(seen_ids, _DEDUP_KEY, "left_anti")
    new_changes = txn.scratch.keep(new_changes)
    new_ids = new_changes.select(
        "change_id", F.lit(batch_id).cast("long").alias("batch"), "day"
    )
    new_ids.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
        seen_dir
    )
    return new_changes.drop("change_id", "day")


def _read_seen_ids(changes: DataFrame, seen_dir: str) -> DataFrame | None:
    """Read seen IDs from the batch's day partitions, filtering on its ID range to skip files."""
    spark = changes.sparkSession
    fs = HadoopFiles(spark, seen_dir)
    # Safe to collect: at most one row per calendar day.
    daily_ranges = (
        changes.groupBy("day").agg(F.min("change_id"), F.max("change_id")).collect()
    )
    ranges_to_scan = [
        row for row in daily_ranges if fs.exists(f"{seen_dir}/day={row.day}")
    ]
    if not ranges_to_scan:
        return None
    days, min_ids, max_ids = zip(*ranges_to_scan, strict=True)
    paths = [f"{seen_dir}/day={day}" for day in days]
    seen_ids = spark.read.schema("change_id long, batch long").parquet(*paths)
    return seen_ids.filter(F.col("change_id").between(min(min_ids), max(max_ids)))
