"""Replay the change feed to reconstruct the results of each nightly storage run.

Running the job for each date would rescan the facts every time. Instead, each change is converted
to a *delta* for a space and run date, and running sums of the deltas give the totals for all
dates in one pass. Each window partition holds at most one row per run date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trueup.functions.logic import any_of
from trueup.functions.times import utc_date
from trueup.operators.reconcile import prefix_columns
from trueup.operators.totals import get_latest_by_key, union_all, sum_by_key
from trueup.plans.assets import placed
from trueup.plans.feed import is_change_type
from trueup.plans.measures import MAIN_MEASURES, asset_facts
from trueup.sources.schemas import SPACE_KEY


def feed_dates(changes: DataFrame) -> DataFrame:
    """Return each distinct ``run_date`` in the change feed."""
    return changes.select(utc_date("changed_at").alias("run_date")).distinct()


def _nightly_states(changes: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each asset's state on the dates it changed. Deleted assets have a null customer id.

    Changes before ``start_date`` are assigned to that date. A change dated after one with a higher
    id is stale and is ignored.
    """
    states = changes.select(
        "asset_id",
        F.greatest(utc_date("changed_at"), F.lit(start_date)).alias("run_date"),
        "change_id",
        F.when(~is_change_type("delete"), F.col("customer_id")).alias("customer_id"),
        "space_id",
        "new_sizes.image_size",
    ).filter(F.col("run_date") <= end_date)
    asset_window = Window.partitionBy("asset_id").orderBy("run_date")
    return (
        get_latest_by_key(states, ["asset_id", "run_date"], "change_id")
        .withColumn("newest_id", F.max("change_id").over(asset_window))
        .filter(F.col("change_id") == F.col("newest_id"))
    )


def _space_deltas(image_storage: DataFrame, states: DataFrame) -> DataFrame:
    """Emit a positive delta for each new state and a negative delta for the state it replaces."""
    state = F.struct(*SPACE_KEY, "image_size")
    asset_window = Window.partitionBy("asset_id").orderBy("run_date")
    snapshot = image_storage.select("asset_id", state.alias("copied"))
    signed_states = F.create_map(
        F.lit(1), state, F.lit(-1), F.coalesce("previous", "copied")
    )
    return (
        states.withColumn("previous", F.lag(state).over(asset_window))
        .join(snapshot, "asset_id", "left")
        .select("run_date", F.explode(signed_states).alias("image_count", "state"))
        .select("run_date", "image_count", "state.*")
        .withColumn("image_size", F.col("image_count") * F.col("image_size"))
    )


def nightly_totals(
    image_storage: DataFrame,
    changes: DataFrame,
    opening_totals: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute space totals before and after each run from ``start_date`` to ``end_date``.

    The first run has a row for every space and is compared with ``opening_totals``. Later runs
    have a row for each space with changes and are compared with the previous run.
    """
    baseline = union_all(
        asset_facts(image_storage).select(*SPACE_KEY, *MAIN_MEASURES),
        prefix_columns(
            opening_totals.select(*SPACE_KEY, *MAIN_MEASURES), "opening", MAIN_MEASURES
        ),
    ).withColumn("run_date", F.lit(start_date))
    deltas = placed(
        _space_deltas(image_storage, _nightly_states(changes, start_date, end_date))
    )
    space_window = Window.partitionBy(*SPACE_KEY).orderBy("run_date")
    live_cols = {
        f"live_{name}": F.sum(name).over(space_window) for name in MAIN_MEASURES
    }
    stored_cols = (
        F.when(F.col("run_date") == start_date, F.col(f"opening_{name}"))
        .otherwise(F.col(f"live_{name}") - F.col(name))
        .alias(f"stored_{name}")
        for name in MAIN_MEASURES
    )
    was_live = F.col("live_image_count") > F.col("image_count")
    return (
        sum_by_key([*SPACE_KEY, "run_date"], baseline, deltas)
        .fillna(0)
        .withColumns(live_cols)
        .select(
            "run_date", *SPACE_KEY, *live_cols, *stored_cols, was_live.alias("was_live")
        )
    )


def nightly_drift(totals: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return one row per date in ``run_dates`` with the drift that run would have reported."""
    date_spine = totals.sparkSession.tvf.explode(F.lit(list(run_dates))).toDF(
        "run_date"
    )
    drift_cols = {
        f"{name}_drift": F.abs(F.col(f"live_{name}") - F.col(f"stored_{name}"))
        for name in MAIN_MEASURES
    }
    is_live = F.col("live_image_count") > 0
    drift_by_space = totals.select(
        "run_date",
        (is_live.cast("int") - F.col("was_live").cast("int")).alias("opened_spaces"),
        any_of(drift > 0 for drift in drift_cols.values())
        .cast("int")
        .alias("changed_spaces"),
        *(drift.alias(name) for name, drift in drift_cols.items()),
    )
    live_spaces = F.sum("opened_spaces").over(Window.orderBy("run_date"))
    return (
        sum_by_key(["run_date"], drift_by_space, date_spine)
        .fillna(0)
        .select(
            "run_date", live_spaces.alias("live_spaces"), "changed_spaces", *drift_cols
        )
    )


def totals_on(totals: DataFrame, run_date: date) -> DataFrame:
    """Return the space totals as of the end of the run on ``run_date``."""
    history = totals.filter(F.col("run_date") <= run_date).select(
        *SPACE_KEY,
        "run_date",
        *(F.col(f"live_{name}").alias(name) for name in MAIN_MEASURES),
    )
    return get_latest_by_key(history, SPACE_KEY, "run_date").drop("run_date")
