"""Load a CSV backup of the storage fact table."""

from pyspark.sql import DataFrame, SparkSession

from trueup.jobs.runner import Job, Run
from trueup.operators.hints import rebalance_for_write
from trueup.operators.totals import union_all
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.plans.export import (
    get_rejected_lines,
    get_valid_lines,
    get_latest_per_asset,
    parse_lines,
)
from trueup.sources.schemas import IMAGE_STORAGE, STORAGE_EXPORT
from trueup.sources.store import Transaction


def _load(draft: Transaction, _: Options, lines: DataFrame) -> None:
    parsed_df = draft.scratch.keep(parse_lines(lines))
    valid_df = get_valid_lines(parsed_df)
    rejected_df = get_rejected_lines(parsed_df)
    if "assets" in draft:
        valid_df = union_all(draft.read("assets"), valid_df)
        rejected_df = union_all(draft.read("quarantined_lines"), rejected_df).distinct()
    draft.write(
        assets=get_latest_per_asset(valid_df),
        quarantined_lines=rebalance_for_write(rejected_df),
    )


LOAD = Job("storage_export_load", [STORAGE_EXPORT], _load)


def storage_export_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load a CSV backup into a typed table and quarantine invalid lines with a rejection reason.

    Each row records its source file and line, so loads are idempotent and the result does not
    depend on the order in which files are loaded.
    """
    version = Run(spark, input_dir, output_dir, options).execute(LOAD)
    return version.read("assets").select(*IMAGE_STORAGE.columns)
