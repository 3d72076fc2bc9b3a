"""Replay the nightly storage job over the change feed to measure the drift for each run date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.plans import replay as plan
from trueup.plans.measures import space_rows
from trueup.sources.inputs import read_tables
from trueup.sources.parts import PartitionOverwrite
from trueup.sources.schemas import (
    CUSTOMER_STORAGE,
    DATE,
    IMAGE_STORAGE,
    LONG,
    STORAGE_CHANGES,
    Table,
    struct,
)
from trueup.sources.scratch import output_folder, scratch_space
from trueup.sources.store import VersionedStore, Snapshot

RUNS = Table(
    "runs",
    struct(
        run_date=DATE,
        live_spaces=LONG,
        changed_spaces=LONG,
        image_count_drift=LONG,
        image_size_drift=LONG,
    ),
)


def _store(spark: SparkSession, output_dir: str | None) -> VersionedStore:
    return VersionedStore(spark, f"{output_folder(spark, output_dir)}/daily_run_replay")


def _get_last_run_date(snapshot: Snapshot) -> date:
    return date.fromisoformat(snapshot.label) if snapshot.number else date.min


def _commit_daily_runs(
    snapshot: Snapshot, run_dates: Sequence[date], totals_df: DataFrame
) -> Snapshot:
    """Materialize ``totals_df`` once, then read and commit one partition per run date."""
    run_date_col = F.col("run_date")
    previous_runs_df = snapshot.read_or_empty(RUNS)
    with scratch_space(totals_df.sparkSession) as scratch:
        totals_df = scratch.keep(totals_df.hint("rebalance", "run_date"), "run_date")
        runs_df = scratch.keep(
            previous_runs_df.unionByName(plan.nightly_drift(totals_df, run_dates))
        )
        for run_date in run_dates:
            with snapshot.draft(run_date.isoformat()) as draft:
                daily_df = totals_df.filter(run_date_col == run_date)
                draft.write(
                    space_totals=PartitionOverwrite(
                        daily_df, F.unix_date(run_date_col), rebalance=False
                    ),
                    runs=runs_df.filter(run_date_col <= run_date),
                )
            snapshot = draft.commit()
    return snapshot


def daily_run_replay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    until: date = date.max,
) -> DataFrame:
    """Return the drift the storage job would have found on each date in the change feed.

    The first run is compared with the stored totals, and each later run with the previous one. Each
    run is committed with its space totals, so a later call with the same output directory resumes
    after the last committed date. The number of fact scans does not depend on the number of dates.
    """
    assets_df, changes_df, stored_df = read_tables(
        spark, input_dir, IMAGE_STORAGE, STORAGE_CHANGES, CUSTOMER_STORAGE
    )
    snapshot = _store(spark, output_dir).latest()
    # Safe to collect: at most one row per calendar day, regardless of feed size.
    feed_dates = sorted(row.run_date for row in plan.feed_dates(changes_df).collect())
    if run_dates := [
        day for day in feed_dates if _get_last_run_date(snapshot) < day <= until
    ]:
        if snapshot.number:
            baseline_df = plan.totals_on(snapshot.read("space_totals"), run_dates[0])
        else:
            baseline_df = space_rows(stored_df)
        totals_df = plan.nightly_totals(
            assets_df, changes_df, baseline_df, run_dates[0], run_dates[-1]
        )
        snapshot = _commit_daily_runs(snapshot, run_dates, totals_df)
    return snapshot.read_or_empty(RUNS).orderBy("run_date")


def read_replayed_totals(
    spark: SparkSession, output_dir: str, run_date: date
) -> DataFrame:
    """Return each space's image count and bytes as of the replayed run on ``run_date``."""
    return plan.totals_on(
        _store(spark, output_dir).latest().read("space_totals"), run_date
    )
