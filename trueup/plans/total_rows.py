"""Ensure that every customer in the totals table has exactly one total row."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.operators.joins import lookup_join
from trueup.operators.totals import union_all
from trueup.plans.measures import (
    DEFAULT_POLICY,
    MEASURES,
    is_space_row,
    is_total_row,
    to_measure_names,
    space_rows,
    to_table_columns,
)


def find_duplicate_total_rows(customer_storage: DataFrame) -> DataFrame:
    """Return all total rows for customers that have more than one."""
    totals = customer_storage.filter(is_total_row())
    duplicate_keys = totals.groupBy("customer_id").count().filter(F.col("count") > 1)
    return lookup_join(totals, duplicate_keys, ["customer_id"], "left_semi")


def consolidate_total_rows(
    customer_storage: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the table with one total row per customer, summed from its stored space rows.

    The policy comes from the customer's most recently calculated total row with a non-null
    policy, falling back to the default. A customer without space rows gets zeros.
    """
    is_total_with_policy = is_total_row() & F.isnotnull("storage_policy")
    latest = F.max(
        F.when(is_total_with_policy, F.struct("last_calculated", "storage_policy"))
    )
    has_spaces = F.bool_or(is_space_row())
    totals = (
        to_measure_names(customer_storage)
        .groupBy("customer_id")
        .agg(
            F.coalesce(latest["storage_policy"], F.lit(DEFAULT_POLICY)).alias(
                "storage_policy"
            ),
            F.lit(run_time).alias("last_calculated"),
            *(
                F.when(has_spaces, F.sum(F.when(is_space_row(), F.col(name))))
                .otherwise(0)
                .alias(name)
                for name in MEASURES
            ),
        )
    )
    return to_table_columns(union_all(space_rows(customer_storage), totals))
