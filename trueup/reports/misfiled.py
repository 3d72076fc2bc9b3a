"""Reports on assets whose key columns do not match the keys encoded in their asset ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import any_of, differs, all_not_null, is_true
from trueup.operators.totals import union_all
from trueup.plans.assets import placed, with_id_keys
from trueup.sources.inputs import read_table, read_tables
from trueup.sources.schemas import IMAGE_STORAGE, IMAGES, SPACE_KEY

_ID_KEYS = tuple(f"id_{key}" for key in SPACE_KEY)


def _find_misfiled(facts: DataFrame) -> DataFrame:
    """Return misfiled ``facts`` rows with their ``problem`` and the keys parsed from their ID."""
    # Nearly every ID starts with its literal key values, so a prefix check skips most parsing.
    expected_prefix = F.concat("customer_id", F.lit("/"), "space_id", F.lit("/"))
    candidates = facts.filter(~is_true(F.startswith("asset_id", expected_prefix)))
    is_parseable = all_not_null(*_ID_KEYS)
    problem = (
        F.when(~is_parseable, "unreadable_id")
        .when(~all_not_null(*SPACE_KEY), "null_key")
        .when(any_of(map(differs, SPACE_KEY, _ID_KEYS)), "key_differs")
    )
    id_keys_or_null = {key: F.when(is_parseable, F.col(key)) for key in _ID_KEYS}
    return (
        with_id_keys(candidates, "id_")
        .withColumns({"problem": problem, **id_keys_or_null})
        .filter(F.isnotnull("problem"))
    )


def misfiled_assets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return fact rows whose customer or space is null or does not match their asset ID."""
    tables = (IMAGES, IMAGE_STORAGE)
    facts = (
        df.select(F.lit(table.name).alias("table_name"), "asset_id", *SPACE_KEY)
        for table, df in zip(
            tables, read_tables(spark, input_dir, *tables), strict=True
        )
    )
    return _find_misfiled(union_all(*facts)).select(
        "table_name", "asset_id", "problem", *SPACE_KEY, *_ID_KEYS
    )


def misfiled_space_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the images and bytes each space would gain and lose if assets were rekeyed by ID.

    Recalculation does not validate the key columns, so this usage remains attributed to the wrong
    space or to no space.
    """
    misfiled = _find_misfiled(read_table(spark, input_dir, IMAGE_STORAGE))

    def build_transfer(direction: str, keys: tuple[str, ...]) -> Column:
        key_cols = (
            F.col(key).alias(name) for key, name in zip(keys, SPACE_KEY, strict=True)
        )
        return F.struct(*key_cols, F.lit(direction).alias("direction"))

    transfers = misfiled.filter(all_not_null(*_ID_KEYS)).select(
        F.inline(
            F.array(
                build_transfer("gained", _ID_KEYS), build_transfer("lost", SPACE_KEY)
            )
        ),
        "image_size",
    )
    measures = {"images": F.lit(1), "bytes": F.col("image_size")}
    agg_exprs = (
        F.sum(F.when(F.col("direction") == direction, measure)).alias(
            f"{unit}_{direction}"
        )
        for direction in ("gained", "lost")
        for unit, measure in measures.items()
    )
    return placed(transfers).groupBy(*SPACE_KEY).agg(*agg_exprs).fillna(0)
