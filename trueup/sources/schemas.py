"""Declared schemas for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Table:
    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def empty(self, spark: SparkSession) -> DataFrame:
        # limit(0) tells the optimizer the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], self.schema).limit(0)


def struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TEXT = StringType()
LONG = LongType()
INT = IntegerType()
FLAG = BooleanType()
TIME, DATE = TimestampType(), DateType()

# space_id is only unique within a customer, so a space needs a composite key.
SPACE_KEY = ("customer_id", "space_id")
SIZE_COLUMNS = ("image_size", "thumbnail_size", "adjunct_size")

_SIZES_SCHEMA = struct(image_size=LONG, thumbnail_size=LONG, adjunct_size=LONG)

IMAGES = Table(
    "images",
    struct(
        asset_id=TEXT,
        customer_id=LONG,
        space_id=LONG,
        created_at=TIME,
        media_type=TEXT,
        width=INT,
        height=INT,
    ),
)

IMAGE_STORAGE = Table(
    "image_storage",
    struct(
        asset_id=TEXT,
        customer_id=LONG,
        space_id=LONG,
        image_size=LONG,
        thumbnail_size=LONG,
        adjunct_size=LONG,
        last_checked=TIME,
    ),
)

ADJUNCTS = Table(
    "adjuncts",
    struct(
        asset_id=TEXT,
        adjunct_name=TEXT,
        origin_url=TEXT,
        adjunct_size=LONG,
        created_at=TIME,
    ),
)

# The source of truth from which the totals are derived.
FACT_TABLES = (IMAGES, IMAGE_STORAGE, ADJUNCTS)

ENTITY_COUNTERS = Table(
    "entity_counters",
    struct(counter_type=TEXT, counter_scope=TEXT, customer_id=LONG, next_value=LONG),
)

CUSTOMER_STORAGE = Table(
    "customer_storage",
    struct(
        customer_id=LONG,
        space_id=LONG,
        storage_policy=TEXT,
        number_of_stored_images=LONG,
        total_size_of_stored_images=LONG,
        total_size_of_thumbnails=LONG,
        number_of_stored_adjuncts=LONG,
        total_size_of_stored_adjuncts=LONG,
        last_calculated=TIME,
    ),
)

STORAGE_CHANGES = Table(
    "storage_changes",
    struct(
        change_id=LONG,
        change_type=TEXT,
        asset_id=TEXT,
        customer_id=LONG,
        space_id=LONG,
        old_sizes=_SIZES_SCHEMA,
        new_sizes=_SIZES_SCHEMA,
        changed_at=TIME,
        received_at=TIME,
    ),
)

STORAGE_EXPORT = Table(
    "storage_export", struct(file_name=TEXT, line_number=LONG, line_text=TEXT)
)

PUBLISHED_METRICS = Table(
    "published_metrics",
    struct(
        metric_name=TEXT,
        metric_unit=TEXT,
        metric_value=LONG,
        published_at=TIME,
        dimensions=ArrayType(struct(dimension_name=TEXT, dimension_value=TEXT)),
    ),
)

STORAGE_POLICIES = Table(
    "storage_policies",
    struct(storage_policy=TEXT, max_images=LONG, max_image_bytes=LONG),
)

ORDERS = Table("orders", struct(o_orderkey=LONG, o_totalprice=DoubleType()))

ORDER_LINES = Table("lineitem", struct(l_orderkey=LONG, l_extendedprice=DoubleType()))
