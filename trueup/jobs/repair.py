"""Repair errors in the storage facts that a recalculation would propagate into the totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.jobs.runner import Job, Run
from trueup.operators.hints import rebalance_for_write
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.plans.repair import plan_repairs, apply_repairs
from trueup.sources.schemas import ADJUNCTS, IMAGE_STORAGE, IMAGES
from trueup.sources.store import Transaction


def _repair(
    draft: Transaction,
    _: Options,
    assets: DataFrame,
    images: DataFrame,
    adjuncts: DataFrame,
) -> None:
    repair_plan_df = draft.scratch.keep(plan_repairs(assets, images, adjuncts))
    draft.write(
        image_storage=apply_repairs(repair_plan_df),
        repaired_rows=rebalance_for_write(repair_plan_df.filter(F.isnotnull("repair"))),
    )


REPAIR = Job(
    "storage_facts_repair",
    (IMAGE_STORAGE, IMAGES, ADJUNCTS),
    _repair,
    maintains=IMAGE_STORAGE,
)


def storage_facts_repair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Drop rows of deleted images, sync customer and space from images, and recompute adjunct bytes.

    If an image lacks a customer or a space, neither is updated. Null adjunct bytes stay null as long
    as there are none to record. Every deleted or updated row is committed to ``repaired_rows`` with
    its old values. Later jobs with the same input and output directories read the repaired facts.
    """
    return (
        Run(spark, input_dir, output_dir, options)
        .execute(REPAIR)
        .read(IMAGE_STORAGE.name)
    )
