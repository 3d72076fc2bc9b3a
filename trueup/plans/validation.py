"""Define data quality rules for the recalculation inputs and find the rows that violate them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.functions.logic import any_of
from trueup.operators.totals import ones_column, union_all, sum_by_key
from trueup.plans.assets import unplaced, unreadable_adjuncts
from trueup.plans.counters import (
    COUNTED_CUSTOMER_ID,
    customer_counters,
    is_other_counter,
    space_counters,
)
from trueup.plans.measures import MEASURE_COLUMNS
from trueup.sources.schemas import (
    ADJUNCTS,
    CUSTOMER_STORAGE,
    ENTITY_COUNTERS,
    IMAGE_STORAGE,
    IMAGES,
    SIZE_COLUMNS,
    SPACE_KEY,
    Table,
)

ViolationFinder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ValidationRule:
    """A rule whose ``find`` selects violations. Aggregated rows hold a count in ``bad_rows``."""

    table: Table
    name: str
    find: ViolationFinder


def _negative_value_finder(*columns: str) -> ViolationFinder:
    return lambda df: df.filter(any_of(F.col(column) < 0 for column in columns))


def _duplicate_finder(*columns: str) -> ViolationFinder:
    def find_duplicates(df: DataFrame) -> DataFrame:
        duplicate_counts = df.groupBy(*columns).agg(
            (F.count("*") - 1).alias("bad_rows")
        )
        return duplicate_counts.filter(F.col("bad_rows") > 0)

    return find_duplicates


def _find_invalid_space_scopes(counters: DataFrame) -> DataFrame:
    return space_counters(counters).filter(F.isnull("space_id"))


def _find_invalid_customer_scopes(counters: DataFrame) -> DataFrame:
    return customer_counters(counters).filter(F.isnull(COUNTED_CUSTOMER_ID))


def _find_invalid_counter_values(counters: DataFrame) -> DataFrame:
    value = F.col("next_value")
    return counters.filter(~is_other_counter() & (value.isNull() | (value < 0)))


RULES = (
    ValidationRule(IMAGES, "null_key", unplaced),
    ValidationRule(IMAGE_STORAGE, "null_key", unplaced),
    ValidationRule(
        IMAGE_STORAGE, "negative_size", _negative_value_finder(*SIZE_COLUMNS)
    ),
    ValidationRule(ADJUNCTS, "unreadable_id", unreadable_adjuncts),
    ValidationRule(ADJUNCTS, "repeated_row", _duplicate_finder(*ADJUNCTS.columns)),
    ValidationRule(ENTITY_COUNTERS, "odd_space_scope", _find_invalid_space_scopes),
    ValidationRule(
        ENTITY_COUNTERS, "unreadable_customer_scope", _find_invalid_customer_scopes
    ),
    ValidationRule(ENTITY_COUNTERS, "bad_value", _find_invalid_counter_values),
    ValidationRule(CUSTOMER_STORAGE, "repeated_key", _duplicate_finder(*SPACE_KEY)),
    ValidationRule(
        CUSTOMER_STORAGE,
        "negative_measure",
        _negative_value_finder(*MEASURE_COLUMNS.values()),
    ),
)


def _find_rule_violations(rule: ValidationRule, df: DataFrame) -> DataFrame:
    violations = rule.find(df)
    record = F.struct(
        *(name for name in rule.table.columns if name in violations.columns)
    )
    return violations.select(
        F.lit(rule.table.name).alias("table_name"),
        F.lit(rule.name).alias("rule_name"),
        "bad_rows" if "bad_rows" in violations.columns else ones_column("bad_rows"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("record"),
    )


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule violation, with the offending row as JSON in ``record``."""
    return union_all(
        *(_find_rule_violations(rule, tables[rule.table.name]) for rule in RULES)
    )


def _rules_with_row_count(table_name: str, df: DataFrame) -> DataFrame:
    rule_names = [rule.name for rule in RULES if rule.table.name == table_name]
    table_stats = df.agg(
        F.lit(table_name).alias("table_name"), F.count("*").alias("table_rows")
    )
    return table_stats.withColumn("rule_name", F.explode(F.lit(rule_names)))


def tally(tables: Mapping[str, DataFrame], violations: DataFrame) -> DataFrame:
    """Return ``bad_rows`` and ``table_rows`` for every rule, including those with no violations."""
    row_counts = (_rules_with_row_count(name, df) for name, df in tables.items())
    return sum_by_key(
        ["table_name", "rule_name"], violations.drop("record"), *row_counts
    ).fillna(0)
