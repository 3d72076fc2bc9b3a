"""Jobs that process the change feed in a single batch."""

from pyspark.sql import DataFrame, SparkSession

from trueup.jobs.runner import Job, Run
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.plans.feed import merge_changes
from trueup.plans.measures import to_measure_names, to_table_columns
from trueup.plans.touched import (
    refresh_totals,
    replaced_rows,
    recompute_affected_spaces,
)
from trueup.sources.schemas import CUSTOMER_STORAGE, IMAGE_STORAGE, STORAGE_CHANGES
from trueup.sources.store import Transaction


def _merge(
    draft: Transaction, _: Options, assets: DataFrame, changes: DataFrame
) -> None:
    draft.write(image_storage=merge_changes(assets, changes))


def _recalculate_touched(
    draft: Transaction,
    options: Options,
    assets: DataFrame,
    changes: DataFrame,
    stored: DataFrame,
) -> None:
    replaced_df = draft.scratch.keep(replaced_rows(assets, changes))
    affected_spaces_df = recompute_affected_spaces(assets, replaced_df, changes, stored)
    draft.write(touched_spaces=to_table_columns(affected_spaces_df, "had_stored_row"))
    space_totals_df = to_measure_names(draft.read("touched_spaces"))
    draft.write(
        customer_storage=refresh_totals(stored, space_totals_df, options.run_time)
    )


MERGE = Job(
    "storage_changes_merge",
    (IMAGE_STORAGE, STORAGE_CHANGES),
    _merge,
    maintains=IMAGE_STORAGE,
)
TOUCHED_SPACES = Job(
    "touched_spaces_recalculation",
    (IMAGE_STORAGE, STORAGE_CHANGES, CUSTOMER_STORAGE),
    _recalculate_touched,
    maintains=CUSTOMER_STORAGE,
)


def storage_changes_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Merge the change feed into the storage fact table snapshot to avoid a full reload.

    Later jobs with the same output directory read the merged table until given a new snapshot.
    The feed should cover all changes since the snapshot, so that a late-arriving change is still
    compared with the newer changes that supersede it.
    """
    return (
        Run(spark, input_dir, output_dir, options)
        .execute(MERGE)
        .read(IMAGE_STORAGE.name)
    )


def touched_spaces_recalculation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Recalculate only the spaces affected by the change feed and return their new totals.

    These spaces and their customers' total rows are written to the totals table. All other rows
    are left unchanged, even if they have drifted. Run this before merging the feed, because the
    merge discards the previous space of a moved asset.
    """
    return (
        Run(spark, input_dir, output_dir, options)
        .execute(TOUCHED_SPACES)
        .read("touched_spaces")
    )
