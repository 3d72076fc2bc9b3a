"""Column mappings and fact aggregations for the five storage measures.

The totals table has a *space row* per space and a *total row*, with a null ``space_id``, per
customer. It has no primary key, so duplicate rows are all retained and counted. The plans use
short measure names and map them back to the table's column names only on output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.operators.totals import ones_column, union_all, sum_by_key
from trueup.plans.assets import hosted_adjuncts, placed
from trueup.sources.schemas import CUSTOMER_STORAGE, SIZE_COLUMNS, SPACE_KEY

DEFAULT_POLICY = "default"

MEASURE_COLUMNS = {
    "image_size": "total_size_of_stored_images",
    "image_count": "number_of_stored_images",
    "thumbnail_size": "total_size_of_thumbnails",
    "adjunct_size": "total_size_of_stored_adjuncts",
    "adjunct_count": "number_of_stored_adjuncts",
}
MEASURES = tuple(MEASURE_COLUMNS)

# Measures that can be computed from the storage facts without the adjuncts table.
ASSET_MEASURES = ("image_count", *SIZE_COLUMNS)

# The two measures used for quotas and for deciding whether a space has drifted.
MAIN_MEASURES = ("image_count", "image_size")


def is_space_row() -> Column:
    return F.isnotnull("space_id")


def is_total_row() -> Column:
    return F.isnull("space_id")


def to_measure_names(customer_storage: DataFrame) -> DataFrame:
    rename_map = {column: name for name, column in MEASURE_COLUMNS.items()}
    return customer_storage.withColumnsRenamed(rename_map)


def to_table_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the totals table columns present in ``df``, using the table's names and order."""
    df = df.withColumnsRenamed(MEASURE_COLUMNS)
    return df.select(
        *(name for name in CUSTOMER_STORAGE.columns if name in df.columns), *extra_cols
    )


def space_rows(customer_storage: DataFrame) -> DataFrame:
    return to_measure_names(customer_storage).filter(is_space_row())


def total_rows(customer_storage: DataFrame) -> DataFrame:
    return to_measure_names(customer_storage).filter(is_total_row())


def asset_facts(image_storage: DataFrame) -> DataFrame:
    """Return each measured asset's contribution to its space totals."""
    return placed(image_storage).select(
        *SPACE_KEY, ones_column("image_count"), *SIZE_COLUMNS
    )


def space_facts(image_storage: DataFrame, adjuncts: DataFrame) -> DataFrame:
    """Return the contribution of each measured asset and hosted adjunct to its space totals."""
    return union_all(
        asset_facts(image_storage).withColumn("adjunct_count", F.lit(0)),
        placed(hosted_adjuncts(adjuncts)).select(
            *SPACE_KEY, ones_column("adjunct_count")
        ),
    )


def is_live() -> Column:
    """Check whether aggregated facts include a measured asset. Adjunct-only spaces are not live."""
    return F.isnotnull("image_count")


def live_totals(facts: DataFrame) -> DataFrame:
    """Sum ``facts`` for each live space. A size is null if it is null for every asset."""
    return sum_by_key(SPACE_KEY, facts).filter(is_live())
