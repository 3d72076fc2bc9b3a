"""Incrementally recalculate the spaces affected by the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.operators.joins import semi_join, outer_lookup_join, bloom_prefilter
from trueup.operators.reconcile import prefix_columns, roll_up
from trueup.operators.totals import ones_column, union_all, sum_by_key
from trueup.plans.assets import placed
from trueup.plans.feed import changed_assets, get_latest_states
from trueup.plans.measures import (
    ASSET_MEASURES,
    DEFAULT_POLICY,
    MEASURES,
    space_rows,
    to_table_columns,
    total_rows,
)
from trueup.sources.schemas import SIZE_COLUMNS, SPACE_KEY


def replaced_rows(image_storage: DataFrame, changes: DataFrame) -> DataFrame:
    """Return snapshot rows for changed assets. A Bloom filter prunes others before the shuffle."""
    changed_ids = changed_assets(changes)
    candidates = bloom_prefilter(placed(image_storage), changes, ["asset_id"])
    return candidates.join(changed_ids, "asset_id", "left_semi").select(
        *SPACE_KEY, *SIZE_COLUMNS
    )


def _signed_measures(assets: DataFrame, sign: int) -> DataFrame:
    """Return signed asset measures, counting non-null sizes to detect when none remain."""
    return assets.select(
        *SPACE_KEY,
        F.lit(sign).alias("image_count"),
        *((sign * F.col(size)).alias(size) for size in SIZE_COLUMNS),
        *(
            F.when(F.isnotnull(size), sign).alias(f"known_{size}")
            for size in SIZE_COLUMNS
        ),
    )


def recompute_affected_spaces(
    image_storage: DataFrame,
    replaced: DataFrame,
    changes: DataFrame,
    customer_storage: DataFrame,
) -> DataFrame:
    """Recompute asset measures for each space that appears in a change or lost an asset to one.

    An affected space without assets gets zeros. Snapshot facts are aggregated map-side; the
    ``replaced`` rows are then subtracted and the latest asset states added.
    """
    affected_keys = union_all(changes.select(*SPACE_KEY), replaced.select(*SPACE_KEY))
    baseline = union_all(
        _signed_measures(image_storage, 1),
        customer_storage.select(*SPACE_KEY, ones_column("stored")),
    )
    totals = sum_by_key(
        SPACE_KEY,
        bloom_prefilter(baseline, affected_keys, SPACE_KEY),
        _signed_measures(replaced, -1),
        _signed_measures(get_latest_states(changes).filter(~F.col("is_deleted")), 1),
        affected_keys.select(*SPACE_KEY, ones_column("touches")),
    )
    image_count = F.zeroifnull("image_count")
    size_cols = (
        F.when(image_count == 0, 0)
        .when(F.col(f"known_{size}") > 0, F.col(size))
        .alias(size)
        for size in SIZE_COLUMNS
    )
    return placed(totals.filter(F.isnotnull("touches"))).select(
        *SPACE_KEY,
        image_count.alias("image_count"),
        *size_cols,
        F.isnotnull("stored").alias("had_stored_row"),
    )


def _refresh_spaces(
    stored: DataFrame, affected_spaces: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert spaces, keeping policies and adjunct counts (default policy and 0 for new spaces)."""
    is_affected = F.isnotnull("had_stored_row")
    is_new = ~F.col("had_stored_row")
    live = prefix_columns(affected_spaces, "live", ASSET_MEASURES)
    updates = {
        **{name: F.when(is_affected, F.col(f"live_{name}")) for name in ASSET_MEASURES},
        "last_calculated": F.when(is_affected, run_time),
        "storage_policy": F.when(is_new, DEFAULT_POLICY),
        "adjunct_count": F.when(is_new, 0),
    }
    return outer_lookup_join(stored, live, SPACE_KEY, unmatched=is_new).select(
        *SPACE_KEY,
        *(
            update.otherwise(F.col(name)).alias(name)
            for name, update in updates.items()
        ),
    )


def refresh_totals(
    customer_storage: DataFrame, affected_spaces: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert ``affected_spaces`` into the totals table and recompute their customers' totals."""
    spaces = _refresh_spaces(space_rows(customer_storage), affected_spaces, run_time)
    customer_totals = sum_by_key(
        ["customer_id"], spaces.select("customer_id", *MEASURES)
    )
    affected_customers = semi_join(customer_totals, affected_spaces, ["customer_id"])
    totals = roll_up(
        total_rows(customer_storage), affected_customers, "customer_id", MEASURES
    )
    last_calculated = F.when(F.col("has_children"), run_time).otherwise(
        F.col("last_calculated")
    )
    return to_table_columns(
        union_all(spaces, totals.withColumn("last_calculated", last_calculated))
    )
