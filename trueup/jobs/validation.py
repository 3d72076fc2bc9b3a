"""Validate the inputs of both recalculations before they run."""

from pyspark.sql import DataFrame, SparkSession

from trueup.jobs import counters, storage
from trueup.jobs.runner import Job, Run
from trueup.operators.hints import rebalance_for_write
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.plans.validation import find_violations, tally
from trueup.sources.store import Transaction

INPUTS = (*counters.INPUTS, *storage.INPUTS)


def _validate(draft: Transaction, _: Options, *inputs: DataFrame) -> None:
    tables = {table.name: df for table, df in zip(INPUTS, inputs, strict=True)}
    draft.write(offending_rows=rebalance_for_write(find_violations(tables)))
    draft.write(report=tally(tables, draft.read("offending_rows")))


VALIDATION = Job("input_validation_report", INPUTS, _validate)


def input_validation_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the violation count for each data quality check, and write the failing rows.

    Invalid rows are only reported, since the recalculations tolerate them. A missing column or a
    type mismatch fails the job.
    """
    return Run(spark, input_dir, output_dir, options).execute(VALIDATION).read("report")
