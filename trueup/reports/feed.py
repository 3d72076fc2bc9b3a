"""Change feed reports: daily usage, delivery lag and gap detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions.logic import any_of, differs, is_true
from trueup.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    utc_date,
)
from trueup.operators.ordered import with_lag
from trueup.operators.totals import ones_column, sum_by_key
from trueup.plans.assets import placed
from trueup.plans.feed import (
    changed_assets,
    is_change_type,
    net_effect,
    deduplicate_changes,
)
from trueup.sources.inputs import read_table, read_tables
from trueup.sources.schemas import IMAGE_STORAGE, SIZE_COLUMNS, STORAGE_CHANGES


def _state_struct(change_id: Column, exists: Column) -> Column:
    fields = change_id.alias("change_id"), exists.alias("is_there"), *SIZE_COLUMNS
    return F.struct(*fields).alias("state")


def change_feed_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return changes that conflict with the asset's previous state, indicating a lost change.

    Each asset's initial state comes from the image storage snapshot. A reported change still
    updates the state, so one lost change produces one row.
    """
    changes, assets = read_tables(spark, input_dir, STORAGE_CHANGES, IMAGE_STORAGE)
    initial_state = _state_struct(F.lit(None).cast("bigint"), F.lit(True))
    new_state = _state_struct(F.col("change_id"), ~F.col("deletes"))
    type_flags = is_change_type("insert").alias("inserts"), is_change_type(
        "delete"
    ).alias("deletes")
    # Flatten the size structs into top-level columns to reduce shuffle size.
    old_sizes = (
        F.col(f"old_sizes.{size}").alias(f"old_{size}") for size in SIZE_COLUMNS
    )
    transitions = with_lag(
        deduplicate_changes(
            changes, "asset_id", *type_flags, *old_sizes, "new_sizes.*"
        ).select("*", new_state),
        ["asset_id"],
        "change_id",
        "state",
        opening=assets.join(changed_assets(changes), "asset_id", "semi").select(
            "asset_id", initial_state
        ),
        spread_like=changes,
    )
    previously_existed = is_true("previous.is_there")
    sizes_differ = any_of(
        differs(f"old_{size}", f"previous.{size}") for size in SIZE_COLUMNS
    )
    problem = (
        F.when(F.col("inserts"), F.when(previously_existed, "already_exists"))
        .when(~previously_existed, "not_there")
        .when(sizes_differ, "sizes_differ")
    )
    return transitions.select(
        "change_id",
        "asset_id",
        problem.alias("problem"),
        F.col("previous.change_id").alias("previous_change_id"),
    ).filter(F.isnotnull("problem"))


def change_feed_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize delivery lag, duplicate deliveries and the last arrival time per UTC change date.

    This shows how long an incremental run must wait for a day's late-arriving changes.
    """
    changes = (
        read_table(spark, input_dir, STORAGE_CHANGES)
        .groupBy("change_id", "changed_at", "received_at")
        .agg(F.count("*").alias("deliveries"))
    )
    lag = seconds_between("changed_at", "received_at")
    return changes.groupBy(utc_date("changed_at").alias("change_date")).agg(
        F.count("*").alias("changes"),
        F.sum(F.col("deliveries") - 1).alias("repeated_deliveries"),
        F.count_if(lag > SECONDS_PER_HOUR).alias("over_an_hour_late"),
        F.count_if(lag > SECONDS_PER_DAY).alias("over_a_day_late"),
        F.max(lag).alias("max_lag_seconds"),
        F.max("received_at").alias("complete_at"),
    )


def daily_storage_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's closing image count and bytes for every date in the feed.

    Running totals are computed only for dates on which a customer has changes, then forward-filled
    to its next change date. The number of dates bounds both the date array and each window
    partition.
    """
    assets, changes = map(
        placed, read_tables(spark, input_dir, IMAGE_STORAGE, STORAGE_CHANGES)
    )
    day = utc_date("changed_at").alias("day")
    net_deltas = net_effect("image_count").alias("images"), net_effect(
        "image_size"
    ).alias("bytes")
    # Each customer's opening balance comes from its snapshot rows, if any. That row has a null
    # day, so it sorts first.
    daily_deltas = sum_by_key(
        ["customer_id", "day"],
        assets.select(
            "customer_id", ones_column("images"), F.col("image_size").alias("bytes")
        ),
        changes.select("customer_id"),
        deduplicate_changes(changes, "customer_id", day, *net_deltas).drop("change_id"),
    ).fillna(0)
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_first("day")
    )
    balances = daily_deltas.select(
        "*",
        F.lead("day").over(customer_window).alias("next_day"),
        F.sum("images").over(customer_window).alias("closing_images"),
        F.sum("bytes").over(customer_window).alias("closing_bytes"),
    ).withColumn("calendar", changes.select(F.sort_array(F.collect_set(day))).scalar())
    start = F.coalesce(F.array_position("calendar", F.col("day")), F.lit(1))
    end = F.coalesce(
        F.array_position("calendar", F.col("next_day")), F.size("calendar") + 1
    )
    is_change_date = F.col("usage_date") == F.col("day")
    fill_dates = F.slice("calendar", start.cast("int"), (end - start).cast("int"))
    return balances.withColumn("usage_date", F.explode(fill_dates)).select(
        "customer_id",
        "usage_date",
        F.when(is_change_date, F.col("images")).otherwise(0).alias("net_images"),
        F.when(is_change_date, F.col("bytes")).otherwise(0).alias("net_bytes"),
        "closing_images",
        "closing_bytes",
    )
