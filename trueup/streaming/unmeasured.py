"""Detect images with missing or late measurements, which count in one total but not the other.

A stream-stream join would have to drop late rows or keep unbounded state. Since an asset occurs
once in each stream, its state can be evicted as soon as both sides have arrived. Only unmatched
assets are kept in state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import all_not_null
from trueup.functions.times import SECONDS_PER_HOUR, seconds_between
from trueup.operators.totals import union_all
from trueup.sources.schemas import (
    FLAG,
    IMAGE_STORAGE,
    IMAGES,
    LONG,
    SPACE_KEY,
    TEXT,
    TIME,
    Table,
    struct,
)
from trueup.sources.store import Transaction
from trueup.streaming.runner import CATCH_UP, TriggerOptions, StreamRun
from trueup.streaming.tables import AffectedPartitions, hash_partition, upsert

FINDINGS = Table(
    "findings",
    struct(
        asset_id=TEXT, customer_id=LONG, space_id=LONG, created_at=TIME, reason=TEXT
    ),
)

WAITING = Table(
    "waiting",
    struct(
        asset_id=TEXT,
        customer_id=LONG,
        space_id=LONG,
        created_at=TIME,
        has_image=FLAG,
        last_checked=TIME,
        has_record=FLAG,
    ),
)


def _finding_reason() -> Column:
    """Return the reason an asset is flagged, or null. Assets with no creation time are skipped."""
    return (
        F.when(F.isnull("created_at"), None)
        .when(F.isnull("has_record"), "no_record")
        .when(F.isnull("last_checked"), "no_time")
        .when(seconds_between("created_at", "last_checked") > SECONDS_PER_HOUR, "late")
    )


def _apply_batch(draft: Transaction, sightings: DataFrame) -> None:
    keys = ["asset_id"]
    partition = hash_partition(draft, "asset_id")
    waiting_partitions = AffectedPartitions.of(draft, WAITING, partition, sightings)
    matched_state = waiting_partitions.rows.join(
        sightings, keys, "left_semi"
    ).withColumn("was_waiting", F.lit(True))
    agg_exprs = (
        F.max(name).alias(name) for name in matched_state.columns if name != "asset_id"
    )
    is_waiting = ~all_not_null("has_image", "has_record")
    was_waiting = F.col("was_waiting")
    is_finding = F.isnotnull("reason")
    asset_updates = draft.scratch.keep(
        union_all(matched_state, sightings)
        .groupBy("asset_id")
        .agg(*agg_exprs)
        .withColumn("reason", _finding_reason())
        .filter(is_waiting | was_waiting | is_finding)
    )
    deletes = asset_updates.filter(was_waiting)
    findings = asset_updates.filter(is_finding).select(*FINDINGS.columns)
    draft.write(
        waiting=waiting_partitions.upserted(
            asset_updates.filter(is_waiting), keys, deletes
        ),
        findings=upsert(draft, FINDINGS.name, partition, findings, keys, deletes),
    )


def stream_unmeasured_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = CATCH_UP,
) -> DataFrame:
    """Return images whose sizes are missing or were recorded more than an hour after creation.

    Lateness is based on event time only. A ``no_record`` finding is retracted or updated when the
    storage record arrives.
    """
    run = StreamRun("stream_unmeasured_images", spark, input_dir, output_dir, pace)
    is_present = F.lit(True)
    asset_events = union_all(
        run.stream(IMAGES).select(
            "asset_id", *SPACE_KEY, "created_at", is_present.alias("has_image")
        ),
        run.stream(IMAGE_STORAGE).select(
            "asset_id", "last_checked", is_present.alias("has_record")
        ),
    )
    return run.follow(asset_events, _apply_batch).read_or_empty(FINDINGS)
