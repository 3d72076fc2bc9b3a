"""Read input tables from a directory with one ``<table>.parquet`` file or directory per table."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampNTZType

from trueup.concurrency import map_concurrently
from trueup.sources.files import HadoopFiles
from trueup.sources.schemas import INT, LONG, TIME, Table

# Lossless (stored type, declared type) conversions. TIMESTAMP_NTZ values are treated as UTC.
_TYPE_WIDENINGS = ((INT, LONG), (TimestampNTZType(), TIME))

# By default, the file source ignores new files more than a week older than the latest file seen.
_MAX_FILE_AGE = "36500d"


class InputError(Exception):
    """An input table is missing or does not match its declared schema."""


def read_table(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Validate and read the table's current files using its declared schema."""
    _validate_schema(spark, input_dir, table)
    return _select_declared_columns(
        spark.read.schema(table.schema).parquet(table_path(input_dir, table)), table
    )


def read_tables(spark: SparkSession, input_dir: str, *tables: Table) -> list[DataFrame]:
    return map_concurrently(
        spark, lambda table: read_table(spark, input_dir, table), tables
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame over the table's existing and newly added files."""
    _validate_schema(spark, input_dir, table)
    path = table_path(input_dir, table)
    if not HadoopFiles(spark, path).is_folder(path):
        # The streaming file source only accepts a single file through a glob pattern.
        path = path.removesuffix(".parquet") + "{.parquet}"
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _select_declared_columns(
        reader.option("maxFileAge", _MAX_FILE_AGE).parquet(path), table
    )


def table_fingerprint(spark: SparkSession, input_dir: str, table: Table) -> str | None:
    """Hash the table's file paths, sizes and modification times. Return None if it is missing."""
    path = table_path(input_dir, table)
    if not HadoopFiles(spark, path).exists(path):
        return None
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def table_path(input_dir: str, table: Table) -> str:
    return f"{input_dir.rstrip('/')}/{table.name}.parquet"


def find_schema_mismatches(
    actual: DataType, expected: DataType, name: str
) -> list[str]:
    """List mismatches that prevent reading ``actual`` as ``expected``, ignoring extra columns."""
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        mismatches = []
        for field in expected:
            field_path = f"{name}.{field.name}"
            if field.name in actual.fieldNames():
                mismatches += find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                mismatches.append(f"{field_path} is missing")
        return mismatches
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return find_schema_mismatches(actual.elementType, expected.elementType, name)
    if actual == expected or (actual, expected) in _TYPE_WIDENINGS:
        return []
    return [f"{name} is {actual.simpleString()}, not {expected.simpleString()}"]


def _select_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in order; Spark appends partition columns, declared or not."""
    return df if df.columns == table.columns else df.select(*table.columns)


def _validate_schema(spark: SparkSession, input_dir: str, table: Table) -> None:
    """Fail on schema mismatches, since Spark would silently read missing columns as null."""
    try:
        actual_schema = spark.read.parquet(table_path(input_dir, table)).schema
    except AnalysisException as error:
        raise InputError(f"cannot read {table.name}: {error.getMessage()}") from error
    mismatches = find_schema_mismatches(actual_schema, table.schema, table.name)
    if mismatches:
        raise InputError("; ".join(mismatches))
