"""Compare stored and live totals for drift analysis. Null and missing values count as 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.functions.logic import any_of, delta
from trueup.operators.joins import lookup_join
from trueup.operators.reconcile import prefix_columns
from trueup.operators.totals import ones_column, sum_by_key
from trueup.plans.measures import MAIN_MEASURES, asset_facts, space_rows
from trueup.sources.schemas import SPACE_KEY


def is_drifted() -> Column:
    return any_of(F.col(f"{name}_delta") != 0 for name in MAIN_MEASURES)


def with_deltas(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``m_delta``, which is ``stored_m`` minus ``live_m``, for each measure ``m``."""
    return df.withColumns(
        {f"{name}_delta": delta(f"stored_{name}", f"live_{name}") for name in measures}
    )


def _select_prefixed(df: DataFrame, prefix: str, measures: Sequence[str]) -> DataFrame:
    return prefix_columns(df.select(*SPACE_KEY, *measures), prefix, measures)


def space_drift(
    customer_storage: DataFrame,
    facts: DataFrame,
    measures: Sequence[str] = MAIN_MEASURES,
) -> DataFrame:
    """Compute drift for each stored or live space, summing stored rows with duplicate keys.

    Both sides are aggregated in a single shuffle, which avoids a join.
    """
    stored = _select_prefixed(space_rows(customer_storage), "stored", measures).select(
        "*", ones_column("rows")
    )
    is_live = F.isnotnull("live_image_count")
    live_cols = {
        f"live_{name}": F.when(is_live, F.col(f"live_{name}")) for name in measures
    }
    spaces = sum_by_key(SPACE_KEY, stored, _select_prefixed(facts, "live", measures))
    return with_deltas(
        spaces.filter(is_live | F.isnotnull("rows")).withColumns(live_cols), measures
    )


def row_drift(stored_rows: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Compute deltas for each stored space row, comparing rows with duplicate keys separately."""
    stored = prefix_columns(stored_rows, "stored", MAIN_MEASURES)
    live = sum_by_key(
        SPACE_KEY, _select_prefixed(asset_facts(image_storage), "live", MAIN_MEASURES)
    )
    return with_deltas(lookup_join(stored, live, SPACE_KEY), MAIN_MEASURES)
