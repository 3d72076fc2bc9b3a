"""Tests for the load, merge, validation and replay jobs. The corrupt lines are synthetic."""

from datetime import date

import pytest

from tests.support.comparing import assert_matches_sql_definition, rows
from tests.support.tables import (
    add_file,
    make_adjunct,
    now_plus,
    make_asset,
    make_change,
    make_export_lines,
    make_image,
    make_storage_total,
)
from trueup.jobs.export import storage_export_load
from trueup.jobs.feed import storage_changes_merge
from trueup.jobs.reconciliation import reconcile
from trueup.jobs.repair import storage_facts_repair
from trueup.jobs.replay import daily_run_replay, read_replayed_totals
from trueup.jobs.validation import input_validation_report
from trueup.plans.reconciliation import FieldMapping, Reconciliation
from trueup.sources.schemas import CUSTOMER_STORAGE, IMAGE_STORAGE
from trueup.sources.store import Transaction, VersionedStore


@pytest.fixture
def committed(spark, output_dir):
    return (
        lambda store, table: VersionedStore(spark, f"{output_dir}/{store}")
        .latest()
        .read(table)
    )


def test_malformed_lines_are_quarantined_with_reason(
    spark, given, output_dir, committed
):
    reason_by_line = {
        '"a,""b""", 1 ,+02,-1,"",,': None,
        'a"b,1,1,1,1,1,': "stray_quote",
        "": "field_count",
        "a,1,1,1,1,1,,": "field_count",
        '"",1,1,1,1,1,': "empty_asset_id",
        "a,1,1,1.0,1,1,": "bad_image_size",
        "a,1,1,1,1,1,2024-02-30 01:02:03.000004+00": "bad_last_checked",
    }
    loaded_df = storage_export_load(
        spark,
        given(storage_export=make_export_lines("f.csv", *reason_by_line)),
        output_dir,
    )
    assert rows(loaded_df) == [('a,"b"', 1, 2, -1, None, None, None)]
    assert rows(committed("storage_export_load", "quarantined_lines")) == [
        ("f.csv", line_number, text, reason)
        for line_number, (text, reason) in enumerate(reason_by_line.items(), 2)
        if reason
    ]


def test_export_load_is_order_independent_and_idempotent(
    spark, given, output_dir, committed
):
    later_dir = given(
        storage_export=make_export_lines("b.csv", "x,1,1,20,,,", "x,1,1,30,,,", "cut")
    )
    earlier_dir = given(
        storage_export=make_export_lines(
            "a.csv", "y,1,1,5,,,", "y,1,1,6,,,", "x,1,1,10,,,"
        )
    )
    for input_dir in (later_dir, later_dir, earlier_dir):
        loaded_df = storage_export_load(spark, input_dir, output_dir)
    assert rows(loaded_df, "asset_id", "image_size") == [("x", 30), ("y", 6)]
    assert committed("storage_export_load", "quarantined_lines").count() == 1


def test_fact_repair_records_old_values_and_is_idempotent(
    spark, given, output_dir, committed
):
    input_dir = given(
        images=[
            make_image(1, 2, asset_id="moved"),
            make_image(9, None, asset_id="resized"),
            make_image(1, 1, asset_id="right"),
            make_image(1, 1, asset_id="unmeasured"),
        ],
        image_storage=[
            make_asset(1, 1, 10, 1, 4, asset_id="moved"),
            make_asset(1, 1, 20, 2, None, asset_id="resized"),
            make_asset(1, 1, 30, 3, None, asset_id="right"),
            make_asset(1, 1, 40, 4, 5, asset_id="Right"),
        ],
        adjuncts=[make_adjunct("resized", adjunct_size=7)] * 2
        + [make_adjunct("right", "", adjunct_size=9)],
    )
    columns = ("asset_id", "customer_id", "space_id", "adjunct_size")
    old_values = [
        ("Right", 1, 1, 5, "removed"),
        ("moved", 1, 1, 4, "changed"),
        ("resized", 1, 1, None, "changed"),
    ]
    for expected_repairs in (old_values, []):
        repaired_facts = rows(
            storage_facts_repair(spark, input_dir, output_dir), *columns
        )
        assert repaired_facts == [
            ("moved", 1, 2, 0),
            ("resized", 1, 1, 7),
            ("right", 1, 1, None),
        ]
        assert (
            rows(committed("image_storage", "repaired_rows"), *columns, "repair")
            == expected_repairs
        )


def test_invalid_rows_are_written_with_violated_rule(
    spark, given, output_dir, committed
):
    input_dir = given(
        images=[make_image(1, None, asset_id="a")], adjuncts=[make_adjunct("1/1/b")] * 3
    )
    report_df = input_validation_report(spark, input_dir, output_dir)
    assert rows(report_df.filter("bad_rows > 0")) == [
        ("adjuncts", "repeated_row", 2, 3),
        ("images", "null_key", 1, 1),
    ]
    invalid_df = committed("input_validation_report", "offending_rows")
    violations_df = invalid_df.selectExpr(
        "rule_name", "get_json_object(record, '$.asset_id')"
    )
    assert rows(violations_df) == [("null_key", "a"), ("repeated_row", "1/1/b")]


def test_reconciles_arbitrary_table_pair(spark, given, output_dir, committed):
    reconciliation = Reconciliation(
        name="sizes",
        facts=IMAGE_STORAGE,
        totals=CUSTOMER_STORAGE,
        keys=[
            FieldMapping("owner", "customer_id", "customer_id"),
            FieldMapping("space", "space_id", "space_id"),
        ],
        measures=[
            FieldMapping("bytes", "image_size", "total_size_of_stored_images"),
            FieldMapping("thumbnails", "thumbnail_size", "total_size_of_thumbnails"),
        ],
    )
    input_dir = given(
        image_storage=[
            make_asset(1, 1, 5, 1),
            make_asset(1, 2, 5, 1),
            make_asset(1, 3, 5, None),
        ],
        customer_storage=[
            make_storage_total(1, s, 1, 5, t)
            for s, t in [(1, 1), (2, 9), (4, 1), (None, 1)]
        ],
    )
    report_df = reconcile(reconciliation, spark, input_dir, output_dir)
    assert rows(
        report_df, "space", "delta_bytes", "delta_thumbnails", "drift_status"
    ) == [
        (1, 0, 0, "equal"),
        (2, 0, 8, "drifted"),
        (3, -5, 0, "new"),
        (4, 5, 1, "emptied"),
    ]
    corrected_df = committed("sizes", "corrected_totals")
    assert rows(corrected_df) == [
        (1, 1, 5, 1),
        (1, 2, 5, 1),
        (1, 3, 5, None),
        (1, 4, 0, 0),
    ]


def test_incremental_replay_matches_full_replay(spark, odd_dir, output_dir):
    partial_df = daily_run_replay(spark, odd_dir, output_dir, until=date(2025, 6, 1))
    assert max(rows(partial_df, "run_date")) == (date(2025, 6, 1),)
    full_df = daily_run_replay(spark, odd_dir, output_dir)
    assert_matches_sql_definition("daily_run_replay", full_df, odd_dir)


def test_interrupted_replay_resumes_after_last_committed_run(
    spark, odd_dir, output_dir, committed, monkeypatch
):
    original_commit = Transaction.commit

    def commit_or_fail(transaction):
        if transaction.number > 3:
            monkeypatch.undo()
            raise OSError("stopped by the test")
        return original_commit(transaction)

    monkeypatch.setattr(Transaction, "commit", commit_or_fail)
    with pytest.raises(OSError, match="stopped by the test"):
        daily_run_replay(spark, odd_dir, output_dir)
    committed_runs = rows(committed("daily_run_replay", "runs"))
    full_df = daily_run_replay(spark, odd_dir, output_dir)
    assert committed_runs == rows(full_df)[:3]
    assert (
        VersionedStore(spark, f"{output_dir}/daily_run_replay").latest().number
        == full_df.count()
        > 3
    )
    assert_matches_sql_definition("daily_run_replay", full_df, odd_dir)


def test_replay_retains_daily_totals_and_applies_late_arriving_changes(
    spark, given, output_dir
):
    input_dir = given(
        image_storage=[make_asset(1, 1, 10, asset_id="1/1/a")],
        storage_changes=[
            make_change(1, 10, 15),
            make_change(3, 15, None, now_plus(days=1)),
        ],
    )
    daily_run_replay(spark, input_dir, output_dir)
    late_changes = [
        make_change(2, None, 100, asset_id="late"),
        make_change(4, None, 1, now_plus(days=2)),
    ]
    add_file(input_dir, "storage_changes", late_changes)
    runs_df = daily_run_replay(spark, input_dir, output_dir)
    assert rows(runs_df, "run_date", "live_spaces", "image_size_drift") == [
        (date(2025, 6, 1), 1, 15),
        (date(2025, 6, 2), 0, 15),
        (date(2025, 6, 3), 1, 101),
    ]
    daily_totals = [
        rows(read_replayed_totals(spark, output_dir, date(2025, 6, day)))
        for day in (1, 2, 3)
    ]
    assert daily_totals == [[(1, 1, 1, 15)], [(1, 1, 0, 0)], [(1, 1, 2, 101)]]
