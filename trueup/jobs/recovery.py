"""Crash recovery check for the recalculation jobs on a given file system.

Recovery relies on rename and listing semantics, which vary between file systems. Run this check
before using a new file system for production tables.
"""

import uuid
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.concurrency import map_concurrently
from trueup.jobs.metrics import PublishError
from trueup.jobs.runner import Job, Run
from trueup.jobs.schedule import RECALCULATIONS
from trueup.operators.totals import union_all, sum_by_key
from trueup.sources.scratch import ScratchSpace, output_folder, scratch_space

# No file system handles this URI scheme, so publishing to it simulates an outage.
_UNREACHABLE_METRICS_PATH = "unreachable://metrics"


class RecoveryError(Exception):
    """Raised when an interrupted job leaves the tables or metrics in an inconsistent state."""


def _expect(condition: bool, job: Job, message: str) -> None:
    if not condition:
        raise RecoveryError(f"{job.name}: {message}")


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    signed_dfs = left.withColumn("surplus", F.lit(1)), right.withColumn(
        "surplus", F.lit(-1)
    )
    return sum_by_key(left.columns, *signed_dfs).filter(F.col("surplus") != 0).isEmpty()


def _with_preaggregated_facts(run: Run, job: Job, scratch: ScratchSpace) -> Job:
    """Return a copy of ``job`` that reuses a materialized aggregate of the current facts."""
    *fact_dfs, _ = run.read_all(job.reads)
    agg_df = scratch.keep(job.build.tally(*fact_dfs))
    return replace(
        job, reads=[job.maintains], build=partial(job.build.recalculate, tally=agg_df)
    )


def _interrupt_twice(run: Run, job: Job) -> None:
    """Abandon one attempt just before it commits, then fail the next just after it commits."""
    store = run.store(job)
    table_name = job.maintains.name

    expected_df = run.prepare(job).read(table_name)
    _expect(store.latest().number == 0, job, "a draft became visible without a commit")

    with suppress(PublishError):
        run.with_options(
            metrics=replace(run.options.metrics, folder=_UNREACHABLE_METRICS_PATH)
        ).execute(job)
    snapshot = store.latest()
    _expect(
        snapshot.label == run.label(job),
        job,
        "the commit was lost when publishing failed",
    )
    _expect(
        _have_same_rows(snapshot.read(table_name), expected_df),
        job,
        "the restart gave another table",
    )
    _expect(
        not run.metrics.has(snapshot),
        job,
        "metrics appeared although publishing failed",
    )


def restart_after_stop(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt and restart both recalculations, run them again, and return all their metrics.

    Run 1 must report the drift in the input tables exactly once. Run 2 starts from run 1's commit
    and must report only the counters without images, which recalculation never removes.
    The check runs in a new subdirectory and never touches existing tables in ``output_dir``.

    All attempts use the same facts, so they are aggregated once. Each attempt independently reads
    the stored table, recalculates it and writes all of its outputs.
    """
    work_dir = f"{output_folder(spark, output_dir)}/drill-{uuid.uuid4().hex}"
    first_run, second_run = (Run(spark, input_dir, work_dir) for _ in range(2))

    def check_recovery(scratch: ScratchSpace, recalculation: Job) -> DataFrame:
        job = _with_preaggregated_facts(first_run, recalculation, scratch)
        _interrupt_twice(first_run, job)
        metrics_dfs = [
            run.published(job).selectExpr(
                f"{run_number} AS run_number", "metric_name", "metric_value"
            )
            for run_number, run in enumerate((first_run, second_run), 1)
        ]
        _expect(
            second_run.store(job).latest().number == 2,
            job,
            "a restart committed a second time",
        )
        return union_all(*metrics_dfs)

    with scratch_space(spark) as scratch:
        return union_all(
            *map_concurrently(
                spark, partial(check_recovery, scratch), RECALCULATIONS.values()
            )
        )
