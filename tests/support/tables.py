"""Factories for small synthetic input tables. Columns omitted from a row default to null."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trueup.sources import schemas
from trueup.sources.schemas import CUSTOMER_STORAGE, ENTITY_COUNTERS, SIZE_COLUMNS

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}

NOW = datetime(2025, 6, 1, tzinfo=UTC)
LONG_AGO = datetime(2024, 1, 1, tzinfo=UTC)

_serial = count()


def now_plus(**duration: float) -> datetime:
    return NOW + timedelta(**duration)


def add_file(folder: Path | str, table_name: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLES[table_name].schema)
    )
    pq.write_table(arrow_table, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{next(_serial):06d}.parquet")


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    assert set(tables) <= set(TABLES)
    for name in TABLES:
        add_file(folder, name, tables.get(name, ()))
    return str(folder)


def _make_fact(customer: int | None, space: int | None) -> dict:
    asset_id = f"{customer}/{space}/asset-{next(_serial)}"
    return {"asset_id": asset_id, "customer_id": customer, "space_id": space}


def make_image(customer: int | None, space: int | None, **columns: object) -> dict:
    return _make_fact(customer, space) | columns


def make_images(customer: int | None, space: int | None, num_images: int) -> list[dict]:
    return [make_image(customer, space) for _ in range(num_images)]


def make_asset(
    customer: int | None, space: int | None, *sizes: int | None, **columns: object
) -> dict:
    """Build a storage fact row. ``sizes`` are the image, thumbnail and adjunct sizes, in order."""
    return (
        _make_fact(customer, space)
        | dict(zip(SIZE_COLUMNS, sizes, strict=False))
        | columns
    )


def make_adjunct(
    asset_id: str | None,
    origin: str | None = "https://example.org/a.vtt",
    **columns: object,
) -> dict:
    return {"asset_id": asset_id, "origin_url": origin} | columns


def make_counter(*values: object) -> dict:
    return dict(zip(ENTITY_COUNTERS.columns, values, strict=True))


def make_space_counter(customer: int, scope: str, value: int | None) -> dict:
    return make_counter("space-images", scope, customer, value)


def make_customer_counter(scope: str, value: int | None, owner: int = 0) -> dict:
    return make_counter("customer-images", scope, owner, value)


def make_storage_total(
    customer: int,
    space: int | None,
    *measures: int | None,
    policy: str | None = "default",
    calculated: datetime | None = LONG_AGO,
) -> dict:
    """Build a storage totals row. ``measures`` are in schema order; omitted ones default to 0."""
    values = (customer, space, policy, *(*measures, 0, 0, 0, 0, 0)[:5], calculated)
    return dict(zip(CUSTOMER_STORAGE.columns, values, strict=True))


def make_change(
    change_id: int,
    old_size: int | None,
    new_size: int | None,
    at: datetime = NOW,
    **columns: object,
) -> dict:
    """Build a change event for the image size of asset ``1/1/a``.

    It is an insert if ``old_size`` is None, a delete if only ``new_size`` is None, and an update
    otherwise.
    """
    return {
        "change_id": change_id,
        "change_type": (
            "insert" if old_size is None else "delete" if new_size is None else "update"
        ),
        "asset_id": "1/1/a",
        "customer_id": 1,
        "space_id": 1,
        "old_sizes": None if old_size is None else {"image_size": old_size},
        "new_sizes": None if new_size is None else {"image_size": new_size},
        "changed_at": at,
        "received_at": at,
    } | columns


def make_dimensions(*pairs: tuple[str | None, str | None]) -> list[dict]:
    return [{"dimension_name": name, "dimension_value": value} for name, value in pairs]


def make_metric(
    value: int, at: datetime, database: str = "main", **columns: object
) -> dict:
    return {
        "metric_name": "SpaceTotalDelta",
        "metric_value": value,
        "published_at": at,
        "dimensions": make_dimensions(
            ("RECALCULATOR_NAME", "counters"), ("DATABASE_NAME", database)
        ),
    } | columns


def make_export_lines(file_name: str, *lines: str) -> list[dict]:
    """Build the rows of one export file: a header followed by ``lines``."""
    header = ",".join(schemas.IMAGE_STORAGE.columns)
    return [
        {"file_name": file_name, "line_number": line_number, "line_text": text}
        for line_number, text in enumerate((header, *lines), 1)
    ]


def make_policy(name: str, max_images: int | None, max_bytes: int | None) -> dict:
    return {
        "storage_policy": name,
        "max_images": max_images,
        "max_image_bytes": max_bytes,
    }
