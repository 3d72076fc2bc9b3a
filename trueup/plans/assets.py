"""Assign fact rows to spaces and identify rows with missing or unparseable keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.functions.identifiers import extract_customer_id, extract_space_id
from trueup.functions.logic import all_not_null, is_true
from trueup.operators.hints import with_columns_no_pushdown
from trueup.sources.schemas import SPACE_KEY

# Fast path: nearly every id matches this prefix, which guarantees that it can be parsed.
_PLAIN_ID_PATTERN = r"^\d{1,18}/\d{1,18}/"


def is_hosted() -> Column:
    """Check whether an adjunct uses storage. A null origin yields null, which filters drop."""
    return F.col("origin_url") != ""


def with_id_keys(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add the customer and space ids parsed from ``asset_id``; each is null if unparseable."""
    asset_id = F.col("asset_id")
    keys = {
        "customer_id": extract_customer_id(asset_id),
        "space_id": extract_space_id(asset_id),
    }
    return with_columns_no_pushdown(
        df, **{prefix + name: key for name, key in keys.items()}
    )


def hosted_adjuncts(adjuncts: DataFrame) -> DataFrame:
    """Return the adjuncts that use storage, with their customer and space ids."""
    return with_id_keys(adjuncts.filter(is_hosted()))


def sum_adjuncts_by_asset(adjuncts: DataFrame) -> DataFrame:
    """Compute ``hosted_adjuncts`` and ``live_size`` per asset. Duplicate rows count as one file."""
    return (
        adjuncts.filter(is_hosted())
        .distinct()
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("hosted_adjuncts"),
            F.sum("adjunct_size").alias("live_size"),
        )
    )


def placed(facts: DataFrame) -> DataFrame:
    """Return rows with non-null customer and space ids."""
    return facts.filter(all_not_null(*SPACE_KEY))


def unplaced(facts: DataFrame) -> DataFrame:
    """Return rows with a null customer or space id, which are excluded from space totals."""
    return facts.filter(~all_not_null(*SPACE_KEY))


def unreadable_adjuncts(adjuncts: DataFrame) -> DataFrame:
    """Return hosted adjuncts whose id has no parseable space key. Other adjuncts are ignored."""
    candidates = adjuncts.filter(~is_true(F.col("asset_id").rlike(_PLAIN_ID_PATTERN)))
    return unplaced(hosted_adjuncts(candidates)).drop(*SPACE_KEY)
