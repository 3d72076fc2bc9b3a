"""Reports on side effects and remaining errors that the storage drift report does not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import all_of, differs
from trueup.operators.joins import lookup_join, outer_lookup_join
from trueup.operators.reconcile import prefix_columns
from trueup.operators.totals import ones_column, sum_by_key
from trueup.plans.drift import with_deltas
from trueup.plans.measures import (
    DEFAULT_POLICY,
    MEASURE_COLUMNS,
    MEASURES,
    is_space_row,
    is_total_row,
    live_totals,
    space_facts,
    total_rows,
)
from trueup.plans.storage import has_drift
from trueup.sources.inputs import read_table, read_tables
from trueup.sources.schemas import ADJUNCTS, CUSTOMER_STORAGE, IMAGE_STORAGE, SPACE_KEY


def storage_policy_resets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return space rows whose policy the recalculation would silently reset to the default."""
    stored, assets = read_tables(spark, input_dir, CUSTOMER_STORAGE, IMAGE_STORAGE)
    non_default = stored.filter(
        is_space_row() & differs("storage_policy", F.lit(DEFAULT_POLICY))
    )
    live = assets.groupBy(*SPACE_KEY).agg(F.count("*").alias("storage_rows"))
    return lookup_join(
        non_default.select(*SPACE_KEY, "storage_policy"), live, SPACE_KEY, "inner"
    )


def customer_rollup_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum each customer's stored space rows and check that its total rows match.

    This reads no fact tables, so it is cheap enough to run at any time. All total rows equal a sum
    if and only if their min and max do, so comparing those avoids a join.
    """
    is_space = is_space_row()
    is_total = is_total_row()
    measure_cols = (
        name for name in CUSTOMER_STORAGE.columns if name in MEASURE_COLUMNS.values()
    )
    space_sums = {name: F.sum(F.when(is_space, F.col(name))) for name in measure_cols}
    totals_match = all_of(
        agg_func(F.when(is_total, F.zeroifnull(name))).eqNullSafe(
            F.zeroifnull(space_sum)
        )
        for name, space_sum in space_sums.items()
        for agg_func in (F.min, F.max)
    )
    return (
        read_table(spark, input_dir, CUSTOMER_STORAGE)
        .groupBy("customer_id")
        .agg(
            F.count_if(is_space).alias("space_rows"),
            *(space_sum.alias(name) for name, space_sum in space_sums.items()),
            F.count_if(is_total).alias("total_rows"),
            totals_match.alias("in_step"),
        )
        .filter(F.col("space_rows") > 0)
    )


def customer_total_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return drifted total rows, and customers that have assets but no total row.

    The recalculation silently corrects drifted total rows but never inserts missing ones.
    """
    stored, *facts = read_tables(
        spark, input_dir, CUSTOMER_STORAGE, IMAGE_STORAGE, ADJUNCTS
    )
    stored_totals = prefix_columns(total_rows(stored), "stored", MEASURES)
    customer_totals = sum_by_key(
        ["customer_id"],
        prefix_columns(live_totals(space_facts(*facts)), "live", MEASURES).drop(
            "space_id"
        ),
        stored_totals.select("customer_id", ones_column("total_rows")),
    )
    has_total_row = F.isnotnull("total_rows")
    joined = outer_lookup_join(
        stored_totals, customer_totals, ["customer_id"], unmatched=~has_total_row
    )
    return (
        with_deltas(joined, MEASURES)
        .filter(~has_total_row | has_drift())
        .select(
            "customer_id",
            has_total_row.alias("has_total_row"),
            *(f"{name}_delta" for name in MEASURES),
        )
    )
