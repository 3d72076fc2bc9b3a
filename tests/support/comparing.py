"""Helpers for comparing results with expected rows and with their SQL definitions."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support.tables import TABLES
from trueup.definitions import load_sql_definition


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps in UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    return _sort_rows(collect_in_order(df, *columns))


def to_expected_rows(*records: dict) -> list[tuple]:
    """Convert records to sorted tuples for comparison with the output of ``rows``."""
    return _sort_rows(tuple(record.values()) for record in records)


def run_duckdb_query(query: str, input_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect(config={"threads": 1}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            if pa.types.is_floating(expected[name].type):
                expected_values = pytest.approx(expected_values, rel=1e-9, abs=1e-6)
            assert actual[name].to_pylist() == expected_values, name


def assert_matches_sql_definition(
    name: str, actual_df: DataFrame, input_dir: str
) -> None:
    assert_same_table(
        actual_df.toArrow(), run_duckdb_query(load_sql_definition(name), input_dir)
    )
