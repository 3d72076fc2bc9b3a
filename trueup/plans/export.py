"""Parse the raw lines of a CSV backup into storage facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueup.functions.delimited import field_value, read_utc_time, split_fields
from trueup.functions.identifiers import read_integer
from trueup.operators.hints import with_columns_no_pushdown
from trueup.sources.schemas import (
    IMAGE_STORAGE,
    SIZE_COLUMNS,
    SPACE_KEY,
    STORAGE_EXPORT,
)

LINE_KEY = ("file_name", "line_number")

_FIELD_PARSERS = {
    **dict.fromkeys((*SPACE_KEY, *SIZE_COLUMNS), read_integer),
    "last_checked": read_utc_time,
}


def _rejection_reason() -> Column:
    """Return a line's first validation error, or null if the line is valid."""
    reason = (
        F.when(F.isnull("fields"), "stray_quote")
        .when(F.size("fields") != len(IMAGE_STORAGE.columns), "field_count")
        .when(F.isnull("asset_id_text"), "empty_asset_id")
    )
    for name in _FIELD_PARSERS:
        reason = reason.when(
            F.isnull(name) & F.isnotnull(f"{name}_text"), f"bad_{name}"
        )
    return reason


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed fields. Only rejected lines have raw text and a reason."""
    records = lines.filter(F.col("line_number") != 1)
    raw_cols = {
        f"{name}_text": field_value(F.get("fields", index))
        for index, name in enumerate(IMAGE_STORAGE.columns)
    }
    typed_cols = {
        name: parser(F.col(f"{name}_text")) for name, parser in _FIELD_PARSERS.items()
    }
    tokenized = with_columns_no_pushdown(
        records, fields=split_fields(F.col("line_text"))
    ).withColumns(raw_cols)
    validated = with_columns_no_pushdown(tokenized, **typed_cols).withColumn(
        "reason", _rejection_reason()
    )
    return validated.select(
        *LINE_KEY,
        F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
        "reason",
        F.col("asset_id_text").alias("asset_id"),
        *typed_cols,
    )


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnull("reason")).select(*IMAGE_STORAGE.columns, *LINE_KEY)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("reason")).select(
        *STORAGE_EXPORT.columns, "reason"
    )


def get_latest_per_asset(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate by asset, keeping the last valid line by file name and line number.

    Spark also applies the row number limit before the shuffle, so a heavily duplicated asset
    sends only one row per task to the window.
    """
    asset_window = Window.partitionBy("asset_id").orderBy(*map(F.desc, LINE_KEY))
    ranked = valid_lines.withColumn("rank", F.row_number().over(asset_window))
    return ranked.filter(F.col("rank") == 1).drop("rank")
