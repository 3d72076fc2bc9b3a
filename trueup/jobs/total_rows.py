"""Repair missing and duplicate total rows, which the storage recalculation does not fix."""

from pyspark.sql import DataFrame, SparkSession

from trueup.jobs.runner import Job, Run
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.plans.total_rows import find_duplicate_total_rows, consolidate_total_rows
from trueup.sources.schemas import CUSTOMER_STORAGE
from trueup.sources.store import Transaction


def _repair(draft: Transaction, options: Options, stored: DataFrame) -> None:
    draft.write(
        customer_storage=consolidate_total_rows(stored, options.run_time),
        merged_total_rows=find_duplicate_total_rows(stored),
    )


REPAIR = Job(
    "total_row_repair", [CUSTOMER_STORAGE], _repair, maintains=CUSTOMER_STORAGE
)


def total_row_repair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Ensure each customer has exactly one total row, and return the totals table.

    Quotas are enforced on that row, so a missing row means no limit and duplicates make the limit
    ambiguous. The merged duplicates are also committed so that their policies can be reviewed.
    """
    return (
        Run(spark, input_dir, output_dir, options)
        .execute(REPAIR)
        .read(CUSTOMER_STORAGE.name)
    )
