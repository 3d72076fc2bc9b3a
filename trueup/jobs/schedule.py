"""Entry point for scheduled runs."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trueup.concurrency import map_concurrently
from trueup.jobs import counters, storage
from trueup.jobs.runner import Run
from trueup.operators.totals import union_all
from trueup.options import Options

RECALCULATIONS = {"counters": counters.RECALCULATION, "storage": storage.RECALCULATION}


def scheduled_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options | None = None,
    *,
    jobs: Sequence[str] = tuple(RECALCULATIONS),
) -> DataFrame:
    """Run the selected recalculations and return the number of changed rows of each kind.

    If ``options`` is omitted, it is loaded from environment variables. All inputs are validated
    before anything is written. The jobs then run concurrently and commit independently: if one
    fails, the other still finishes before the error is raised.
    """
    run = Run(
        spark, input_dir, output_dir, options or Options.from_environment(os.environ)
    )
    selected_jobs = [RECALCULATIONS[name] for name in dict.fromkeys(jobs)]
    run.read_all([table for job in selected_jobs for table in job.reads])
    snapshots = map_concurrently(spark, run.execute, selected_jobs)
    return union_all(*(snapshot.read("summary") for snapshot in snapshots))
