"""Maintain a mirror of the storage fact table from the change feed.

The mirror consists of two tables. ``copied`` is the initial snapshot, bucketed by asset and never
shuffled or rewritten afterwards. ``changed`` holds the latest state per asset and arrival date,
so a batch only merges into the partitions for its arrival dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.operators.totals import get_latest_by_key, union_all
from trueup.plans.feed import to_asset_states
from trueup.sources.parts import BucketedTable
from trueup.sources.schemas import IMAGE_STORAGE, STORAGE_CHANGES, Table
from trueup.sources.store import Transaction, VersionedStore, Snapshot
from trueup.streaming.runner import CATCH_UP, TriggerOptions, StreamRun
from trueup.streaming.tables import AffectedPartitions, day_partition

_STREAM_NAME = "stream_storage_mirror"


def _open(draft: Transaction, assets: DataFrame) -> None:
    cdc_defaults = {
        "is_deleted": F.lit(False),
        "last_change_id": F.lit(None).cast("bigint"),
    }
    initial_states = assets.drop("last_checked").withColumns(cdc_defaults)
    draft.write(
        copied=BucketedTable(initial_states, "asset_id", draft.notes["partitions"])
    )


def _apply_batch(draft: Transaction, states: DataFrame) -> None:
    affected = AffectedPartitions.of(
        draft, Table("changed", states.schema), F.col("day"), states
    )
    merged = get_latest_by_key(
        union_all(affected.rows, states), ["asset_id", "day"], "last_change_id"
    )
    draft.write(changed=affected.replaced_by(merged))


def _build_mirror(snapshot: Snapshot) -> DataFrame:
    initial_states = snapshot.read("copied")
    if "changed" not in snapshot:
        return initial_states
    latest_states = get_latest_by_key(
        snapshot.read("changed").drop("day"), ["asset_id"], "last_change_id"
    )
    return initial_states.join(latest_states, "asset_id", "left_anti").unionByName(
        latest_states
    )


def stream_storage_mirror(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = CATCH_UP,
) -> DataFrame:
    """Mirror the latest state of each asset, as determined by its highest change ID.

    Deleted assets are kept as tombstones so that an older, late-arriving change cannot overwrite
    or restore them.
    """
    run = StreamRun(_STREAM_NAME, spark, input_dir, output_dir, pace)
    states = to_asset_states(
        run.stream(STORAGE_CHANGES), day_partition("received_at").alias("day")
    )
    run.start_from(_open, IMAGE_STORAGE)
    return _build_mirror(run.follow(states.drop("last_checked"), _apply_batch))


def read_mirror(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the mirror as of the last committed batch. Safe to call while the stream is running."""
    return _build_mirror(VersionedStore(spark, f"{output_dir}/{_STREAM_NAME}").latest())
