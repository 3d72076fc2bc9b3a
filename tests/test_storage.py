"""Tests for the jobs that maintain storage totals, with hand-calculated expected results."""

import pytest

from tests.support.comparing import to_expected_rows, rows
from tests.support.tables import (
    NOW,
    make_adjunct,
    now_plus,
    make_asset,
    make_change,
    make_storage_total,
)
from trueup.jobs.feed import touched_spaces_recalculation
from trueup.jobs.total_rows import total_row_repair
from trueup.sources.store import VersionedStore


def written(*values, **columns):
    return make_storage_total(*values, calculated=NOW, **columns)


def get_latest_version(spark, output_dir):
    return VersionedStore(spark, f"{output_dir}/customer_storage").latest()


def test_updates_only_affected_spaces_and_their_customer_totals(
    spark, given, output_dir
):
    unaffected_rows = [
        make_storage_total(1, 3, 100, 100),
        make_storage_total(2, 1, 7),
        make_storage_total(2, None, 8),
    ]
    stale_rows = [
        make_storage_total(1, 1, 1, 10, 1, 4, 1, policy="large"),
        make_storage_total(1, None),
    ]
    input_dir = given(
        image_storage=[
            make_asset(1, 1, 10, 1, 1, asset_id="moved"),
            make_asset(1, 3, 5),
            make_asset(2, 1, 5),
        ],
        storage_changes=[make_change(1, 10, 30, asset_id="moved", space_id=2)],
        customer_storage=stale_rows + unaffected_rows,
    )
    affected_df = touched_spaces_recalculation(spark, input_dir, output_dir)
    assert rows(affected_df) == [
        (1, 1, 0, 0, 0, 0, True),
        (1, 2, 1, 30, None, None, False),
    ]
    assert rows(
        get_latest_version(spark, output_dir).read("customer_storage")
    ) == to_expected_rows(
        written(1, 1, 0, 0, 0, 4, 0, policy="large"),
        written(1, 2, 1, 30, None, 0, None),
        written(1, None, 101, 130, 0, 4, 0),
        *unaffected_rows,
    )


def test_repair_leaves_one_total_row_per_customer(spark, given, output_dir):
    space_rows = [
        make_storage_total(1, 1, 2, 20),
        make_storage_total(1, 2, 3, None),
        make_storage_total(2, 1, 4),
    ]
    duplicate_totals = [
        make_storage_total(1, None, policy="small"),
        make_storage_total(1, None, policy="large", calculated=now_plus(days=-2)),
        make_storage_total(1, None, policy=None, calculated=now_plus(days=-1)),
    ]
    input_dir = given(
        customer_storage=[
            *space_rows,
            *duplicate_totals,
            make_storage_total(3, None, 9, policy="small"),
        ]
    )
    assert rows(total_row_repair(spark, input_dir, output_dir)) == to_expected_rows(
        *space_rows,
        written(1, None, 5, 20, policy="large"),
        written(2, None, 4),
        written(3, None, policy="small"),
    )
    assert rows(
        get_latest_version(spark, output_dir).read("merged_total_rows")
    ) == to_expected_rows(*duplicate_totals)
