"""Skewed copies of the sample tables, with a third of all rows on a single hot key."""

from pathlib import Path

import pyarrow.parquet as pq
from numpy.random import default_rng

from tests.support.comparing import run_duckdb_query

# Each row has three copies. Copy 0 gets the hot key; the others stay distributed across keys.
_SPACE = "if(copy = 0, 1, customer_id + copy * 10000) AS customer_id, if(copy = 0, 1, space_id)"
_ASSET = f"copy || asset_id AS asset_id, {_SPACE} AS space_id"
_HOT_ASSET = "if(copy = 0, '1/1/hot', copy || asset_id) AS asset_id"
_IS_CUSTOMER_COUNTER = "counter_type = 'customer-images'"

_REPLACEMENTS = {
    "images": _ASSET,
    "image_storage": _ASSET,
    "adjuncts": f"{_HOT_ASSET}, asset_id || adjunct_name AS adjunct_name",
    "entity_counters": f"""
        if(copy = 0 AND NOT {_IS_CUSTOMER_COUNTER}, 1, serial) AS customer_id,
        if(copy = 0 AND {_IS_CUSTOMER_COUNTER}, 1, serial)::VARCHAR AS counter_scope""",
    "customer_storage": f"{_SPACE} + 0 * space_id AS space_id",
    "storage_changes": f"change_id * 3 + copy AS change_id, {_HOT_ASSET}, {_SPACE} AS space_id",
    "storage_export": """
        copy || file_name AS file_name,
        if(copy = 0, '1/1/hot,1,1,' || serial || ',,,', copy || line_text) AS line_text""",
    "published_metrics": """
        if(copy = 0, 'hot', copy || metric_name) AS metric_name,
        if(copy = 0, [{dimension_name: 'DATABASE_NAME', dimension_value: 'hot'}], dimensions)
            AS dimensions,
        published_at + to_microseconds(serial) AS published_at""",
    "storage_policies": "if(copy = 0, '', copy::VARCHAR) || storage_policy AS storage_policy",
    "orders": "o_orderkey * 3 + copy AS o_orderkey",
    "lineitem": "if(copy = 0, 1, l_orderkey * 3 + copy) AS l_orderkey",
}

_DUPLICATE_ROW_FILTERS = {
    "adjuncts": "origin_url <> ''",
    "customer_storage": "space_id IS NOT NULL AND total_size_of_stored_images < 0",
    "storage_changes": "change_type = 'insert' AND customer_id + space_id IS NOT NULL",
    "published_metrics": "metric_value > 0 AND len(dimensions) = 3",
}


def _write(output_dir: Path, name: str, query: str, source_dir: str) -> None:
    rows = run_duckdb_query(query, source_dir)
    shuffled = rows.take(default_rng(0).permutation(rows.num_rows))
    pq.write_table(
        shuffled, output_dir / f"{name}.parquet", row_group_size=rows.num_rows // 32 + 1
    )


def write_skewed_tables(output_dir: Path, source_dir: str) -> str:
    for name, replacements in _REPLACEMENTS.items():
        replicated_sql = f"SELECT *, row_number() OVER () AS serial FROM {name}, range(3) AS copies(copy)"
        skewed_sql = f"SELECT * EXCLUDE (copy, serial) REPLACE ({replacements}) FROM ({replicated_sql})"
        _write(output_dir, name, skewed_sql, source_dir)
    return str(output_dir)


def write_tables_with_duplicates(output_dir: Path, source_dir: str) -> str:
    """Copy each table. If it allows duplicates, repeat one row to make up a third of the output."""
    for name in _REPLACEMENTS:
        row_sql = (
            f"FROM {name} WHERE {_DUPLICATE_ROW_FILTERS.get(name, 'false')} LIMIT 1"
        )
        half_table_sql = f"FROM {name} QUALIFY row_number() OVER () % 2 = 0"
        duplicates_sql = (
            f"SELECT repeated.* FROM ({row_sql}) repeated, ({half_table_sql})"
        )
        _write(output_dir, name, f"FROM {name} UNION ALL {duplicates_sql}", source_dir)
    return str(output_dir)
