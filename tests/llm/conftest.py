"""Fixtures for the corpus tests. All texts, pages and chats in these tests are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from tuples, padded with nulls."""

    def build(records, schema):
        spark_schema = StructType.fromDDL(schema)
        row_dicts = [
            dict(zip(spark_schema.names, record, strict=False)) for record in records
        ]
        arrow_table = pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))
        return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)

    return build


@pytest.fixture
def documents(table):
    """Return a factory that builds documents from texts or (doc_id, text, lang, source) tuples."""

    def build(records):
        records = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(records)
        ]
        return table(
            records,
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    return build


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a reader that loads a sample table column as a dict keyed by the first column."""

    def read_column(table_name, column):
        arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(
            zip(
                arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True
            )
        )

    return read_column
