"""Compare the current storage facts with a backup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import any_of, delta, differs
from trueup.operators.joins import with_match_flag
from trueup.operators.reconcile import outer_join_sides
from trueup.plans.export import get_valid_lines, get_latest_per_asset, parse_lines
from trueup.sources.inputs import read_tables
from trueup.sources.schemas import (
    IMAGE_STORAGE,
    SIZE_COLUMNS,
    SPACE_KEY,
    STORAGE_EXPORT,
)
from trueup.sources.scratch import keep

_COMPARED_COLUMNS = (*SPACE_KEY, *SIZE_COLUMNS)


def backup_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the assets that were removed, added, moved or resized since the backup.

    A backup covers only some customers, so other customers' assets are not reported as added.
    """
    lines, assets = read_tables(spark, input_dir, STORAGE_EXPORT, IMAGE_STORAGE)
    backup = keep(
        get_latest_per_asset(get_valid_lines(parse_lines(lines))).select(
            "asset_id", *_COMPARED_COLUMNS
        )
    )
    in_backup = F.col("has_backup")
    in_table = F.col("has_table")
    difference_type = (
        F.when(~in_table, "only_backup")
        .when(~in_backup, "only_table")
        .when(
            any_of(
                differs(f"backup_{name}", f"table_{name}") for name in _COMPARED_COLUMNS
            ),
            "changed",
        )
    )
    customer_id = F.when(in_table, F.col("table_customer_id")).otherwise(
        F.col("backup_customer_id")
    )
    differences = (
        outer_join_sides(["asset_id"], _COMPARED_COLUMNS, backup=backup, table=assets)
        .select(
            "asset_id",
            difference_type.alias("difference"),
            customer_id.alias("customer_id"),
            delta("table_image_size", "backup_image_size").alias("image_size_delta"),
        )
        .filter(F.isnotnull("difference"))
    )
    backup_customers = backup.filter(F.isnotnull("customer_id"))
    return (
        with_match_flag(differences, backup_customers, ["customer_id"], "is_covered")
        .filter(F.col("is_covered") | (F.col("difference") != "only_table"))
        .drop("is_covered")
    )
