"""Dry runs of the individual storage recalculation steps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import any_of, is_true
from trueup.operators.joins import anti_join
from trueup.options import DEFAULT_RUN_TIME
from trueup.plans import storage as plan
from trueup.plans.measures import (
    MEASURES,
    asset_facts,
    live_totals,
    space_facts,
    space_rows,
    to_table_columns,
)
from trueup.sources.inputs import read_table, read_tables
from trueup.sources.schemas import ADJUNCTS, CUSTOMER_STORAGE, IMAGE_STORAGE, SPACE_KEY


def _read_totals_and_facts(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored, *facts = read_tables(
        spark, input_dir, CUSTOMER_STORAGE, IMAGE_STORAGE, ADJUNCTS
    )
    return stored, space_facts(*facts)


def _space_writes(
    spark: SparkSession, input_dir: str, run_time: datetime, *write_types: str
) -> DataFrame:
    spaces = plan.recalculate_spaces(
        *_read_totals_and_facts(spark, input_dir), run_time
    )
    return spaces.filter(plan.is_write(*write_types))


def image_storage_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the four image storage measures per space, without reading the adjuncts table."""
    return to_table_columns(
        live_totals(asset_facts(read_table(spark, input_dir, IMAGE_STORAGE)))
    )


def fresh_space_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute all five measures per space using only the fact tables."""
    facts = space_facts(*read_tables(spark, input_dir, IMAGE_STORAGE, ADJUNCTS))
    return to_table_columns(live_totals(facts))


def customer_storage_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return live spaces whose stored totals are incorrect or missing, with a delta per measure."""
    upserts = _space_writes(
        spark, input_dir, DEFAULT_RUN_TIME, plan.INSERT, plan.UPDATE
    )
    return plan.in_report_order(plan.drift_report(upserts))


def customer_storage_upserted(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rows the recalculation would upsert for live spaces, even if unchanged."""
    upserts = _space_writes(spark, input_dir, run_time, plan.INSERT, plan.UPDATE)
    return to_table_columns(upserts, "write_type")


def emptied_spaces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return stored spaces with no image storage rows, including those already zeroed."""
    stored, assets = read_tables(spark, input_dir, CUSTOMER_STORAGE, IMAGE_STORAGE)
    emptied = anti_join(space_rows(stored).drop("storage_policy"), assets, SPACE_KEY)
    has_nonzero_totals = is_true(any_of(F.col(name) != 0 for name in MEASURES))
    return to_table_columns(
        emptied.withColumn("holds_totals", has_nonzero_totals), "holds_totals"
    )


def emptied_space_deltas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return emptied spaces with nonzero stored totals. Each delta is the full stored value."""
    emptied = _space_writes(spark, input_dir, DEFAULT_RUN_TIME, plan.ZERO)
    return plan.drift_report(emptied).drop("live_customer_id", "live_space_id")


def customer_storage_zeroed(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rows the recalculation would write for emptied spaces, even if unchanged."""
    return to_table_columns(_space_writes(spark, input_dir, run_time, plan.ZERO))


def space_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full drift report: drifted and new spaces, followed by emptied spaces."""
    spaces = plan.recalculate_spaces(
        *_read_totals_and_facts(spark, input_dir), DEFAULT_RUN_TIME
    )
    return plan.in_report_order(plan.drift_report(spaces))


def customer_storage_reconciled(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the customer storage table as it would be after the recalculation."""
    return to_table_columns(
        plan.recalculate(*_read_totals_and_facts(spark, input_dir), run_time)
    )
