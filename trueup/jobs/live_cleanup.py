"""Clean up a file-based or database counter table while the application is writing to it.

Stale counters are identified from a single snapshot and committed as a candidate list. An upload
may increment a candidate before the delete runs, so only those still at zero are deleted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.database import tables
from trueup.database.cleanup import delete_zero_counters
from trueup.database.connection import Database
from trueup.database.snapshots import read_snapshot
from trueup.jobs.counters import INPUTS
from trueup.jobs.runner import Job, Run
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.plans.cleanup import stale_counters, without
from trueup.plans.counters import (
    COUNTER_KEY,
    SPACE_COUNTER_KEY,
    count_images,
    is_space_counter,
)
from trueup.sources.schemas import ENTITY_COUNTERS
from trueup.sources.store import Transaction


def _list_stale(
    draft: Transaction, _: Options, images: DataFrame, counters: DataFrame
) -> None:
    draft.write(
        listed=stale_counters(counters, draft.scratch.keep(count_images(images)))
    )


def _list_stale_in_database(
    database: Database, draft: Transaction, options: Options
) -> None:
    snapshot = read_snapshot(
        database, draft.scratch, tables.IMAGES, tables.ENTITY_COUNTERS
    )
    _list_stale(draft, options, *snapshot)


def _write_report(draft: Transaction, rechecked_df: DataFrame) -> None:
    draft.write(
        report=rechecked_df.withColumn(
            "is_deleted", F.col("current_value").eqNullSafe(0)
        )
    )
    deleted_df = draft.read("report").filter(F.col("is_deleted") & is_space_counter())
    draft.write(deleted_space_counters=deleted_df.select(*SPACE_COUNTER_KEY))


def _delete(
    listed: DataFrame, draft: Transaction, _: Options, counters: DataFrame
) -> None:
    rechecked_df = listed.join(counters, list(COUNTER_KEY), "left")
    _write_report(draft, rechecked_df.withColumnRenamed("next_value", "current_value"))
    draft.write(entity_counters=without(counters, listed))


def _delete_in_database(
    database: Database, listed: DataFrame, draft: Transaction, _: Options
) -> None:
    _write_report(draft, delete_zero_counters(database, listed, draft.label))


def clean_up_live(
    spark: SparkSession,
    source: str | Database,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    *,
    delete: bool = False,
) -> DataFrame:
    """List stale counters in an input directory or database, and delete them if ``delete`` is set.

    Returns each candidate with its ``current_value`` (null if another process removed it) and an
    ``is_deleted`` flag. Reusing an earlier run id reuses that run's candidate list, so deletion
    can be limited to counters that were manually reviewed. For a file source, the application
    commits to the counter table in the output directory; a concurrent commit makes the deletion
    fail, and it can then be retried.
    """
    run = Run(spark, source if isinstance(source, str) else None, output_dir, options)
    if isinstance(source, str):
        candidates_df = run.execute(
            Job("stale_counter_listing", INPUTS, _list_stale)
        ).read("listed")
        delete_fn = partial(_delete, candidates_df)
        deletion_job = Job(
            "live_counter_cleanup",
            [ENTITY_COUNTERS],
            delete_fn,
            maintains=ENTITY_COUNTERS,
        )
    else:
        listing_job = Job(
            "database_counter_listing", (), partial(_list_stale_in_database, source)
        )
        candidates_df = run.execute(listing_job).read("listed")
        deletion_job = Job(
            "database_counter_cleanup",
            (),
            partial(_delete_in_database, source, candidates_df),
        )
    if delete and not options.dry_run:
        return run.execute(deletion_job).read("report")
    return candidates_df.withColumns(
        {"current_value": F.lit(0).cast("bigint"), "is_deleted": F.lit(False)}
    )
