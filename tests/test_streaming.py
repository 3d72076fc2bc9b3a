"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparing import assert_matches_sql_definition, rows
from tests.support.odd_tables import EdgeCaseTableGenerator
from tests.support.tables import (
    NOW,
    add_file,
    make_adjunct,
    now_plus,
    make_asset,
    make_change,
    make_customer_counter,
    make_image,
    make_images,
    make_metric,
    make_policy,
    make_space_counter,
    make_storage_total,
)
from trueup.catalog import STREAMS
from trueup.sources.store import Transaction, VersionedStore
from trueup.streaming.mirror import read_mirror
from trueup.streaming.runner import TriggerOptions

STREAMED_TABLES = dict.fromkeys(STREAMS, ("storage_changes",)) | {
    "stream_entity_counters": ("images",),
    "stream_hosted_adjuncts": ("adjuncts",),
    "stream_unmeasured_images": ("images", "image_storage"),
    "stream_drift_alarms": ("published_metrics",),
}


class StreamFeeder:
    """Appends rows to a stream's input and runs the stream until all of them are processed."""

    def __init__(self, spark, name, input_dir, output_dir):
        self.input_dir = input_dir
        self.store = VersionedStore(spark, f"{output_dir}/{name}")
        self.run = lambda *args: STREAMS[name](spark, input_dir, output_dir, *args)

    def __call__(self, **tables):
        for name, new_rows in tables.items():
            add_file(self.input_dir, name, new_rows)
        return self.run()

    def table(self, name):
        return self.store.latest().read(name)


@pytest.fixture
def feeder(spark, given, output_dir):
    return lambda name, **tables: StreamFeeder(spark, name, given(**tables), output_dir)


def interrupt_next_batch(monkeypatch, *, after_commit):
    original_commit = Transaction.commit

    def failing_commit(txn):
        is_batch = "batch" in txn.notes
        if after_commit or not is_batch:
            original_commit(txn)
        if is_batch:
            monkeypatch.undo()
            raise OSError("stopped by the test")

    monkeypatch.setattr(Transaction, "commit", failing_commit)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_restarts_match_sql_definition(
    feeder, monkeypatch, name
):
    tables = EdgeCaseTableGenerator(seed=2).rows()
    first_batch, second_batch, third_batch = (
        {table: tables[table][offset::3] for table in STREAMED_TABLES[name]}
        for offset in range(3)
    )
    feed = feeder(name, **(tables | first_batch))
    for new_rows, after_commit in (({}, True), (second_batch, False)):
        interrupt_next_batch(monkeypatch, after_commit=after_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            feed(**new_rows)
    assert_matches_sql_definition(name, feed(**third_batch), feed.input_dir)
    assert feed.store.latest().label == "batch-2"


def test_backlog_is_processed_in_batches_and_idle_run_commits_nothing(feeder):
    feed = feeder(
        "stream_hosted_adjuncts",
        adjuncts=[make_adjunct("1/1/a"), make_adjunct("unreadable")],
    )
    add_file(
        feed.input_dir, "adjuncts", [make_adjunct("1/1/b"), make_adjunct("unreadable")]
    )
    for _ in range(2):
        assert rows(feed.run(TriggerOptions(files_per_batch=1))) == [(1, 1, 2, None)]
        assert feed.store.latest().number == 2
    assert rows(feed.table("quarantined_adjuncts"), "asset_id", "copies") == [
        ("unreadable", 2)
    ]


def test_processes_restored_file_with_old_modification_time(feeder):
    feed = feeder("stream_hosted_adjuncts", adjuncts=[make_adjunct("1/1/a")])
    feed()
    add_file(feed.input_dir, "adjuncts", [make_adjunct("1/1/b")])
    os.utime(max(Path(feed.input_dir, "adjuncts.parquet").iterdir()), (10**9, 10**9))
    assert rows(feed(), "hosted_adjuncts") == [(2,)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, feeder):
    feed = feeder("stream_hosted_adjuncts", adjuncts=[make_adjunct("1/1/a")])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(feed.run, TriggerOptions(interval="100 milliseconds"))
        while feed.store.latest().number == 0 and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            add_file(feed.input_dir, "adjuncts", [make_adjunct("1/1/b")])
            while feed.store.latest().number == 1:
                query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    assert rows(future.result(), "hosted_adjuncts") == [(2,)]


def test_rejects_checkpoint_out_of_sync_with_tables(feeder):
    feed = feeder("stream_hourly_changes", storage_changes=[make_change(1, None, 5)])
    with feed.store.latest().draft("batch-7") as txn:
        txn.notes["batch"] = 7
    txn.commit()
    with pytest.raises(StreamingQueryException, match="at batch 0, its tables at 7"):
        feed()


def test_counters_are_current_after_every_batch(feeder):
    counters = [
        make_space_counter(1, "1", 50),
        make_space_counter(1, "9", 100),
        make_customer_counter("1", 0),
    ]
    feed = feeder(
        "stream_entity_counters", entity_counters=counters, images=make_images(1, 1, 2)
    )
    assert rows(feed(), "next_value") == [(2,), (100,), (102,)]
    assert rows(
        feed(images=make_images(1, 1, 1) + make_images(1, 9, 1)), "next_value"
    ) == [(1,), (3,), (4,)]


def test_customer_totals_roll_up_spaces_and_ignore_duplicate_changes(feeder):
    totals = [
        make_storage_total(1, 1, 1, 10),
        make_storage_total(1, 2, 4, 40),
        make_storage_total(1, None),
        make_storage_total(2, None, 9),
    ]
    first_change = make_change(1, None, 5)
    feed = feeder(
        "stream_storage_totals", customer_storage=totals, storage_changes=[first_change]
    )
    feed()
    feed(storage_changes=[first_change, make_change(2, None, 7, space_id=3)])
    columns = (
        "customer_id",
        "space_id",
        "number_of_stored_images",
        "total_size_of_stored_images",
    )
    assert rows(feed.table("customer_storage"), *columns) == [
        (1, None, 7, 62),
        (1, 1, 2, 15),
        (1, 2, 4, 40),
        (1, 3, 1, 7),
        (2, None, 9, 0),
    ]


def test_corrects_totals_for_unchanged_customers_and_on_first_space(feeder):
    unchanged_customer_rows = [
        make_storage_total(2, 1, 1, 10),
        make_storage_total(2, 1, 2, 20),
        make_storage_total(2, None, 9, 99),
        make_storage_total(2, None, 8),
    ]
    totals = [make_storage_total(1, None, 7, 70), *unchanged_customer_rows]
    feed = feeder("stream_storage_totals", customer_storage=totals)
    feed(storage_changes=[make_change(1, None, 5)])
    customer_totals_df = feed.table("customer_storage").filter("space_id IS NULL")
    columns = ("customer_id", "number_of_stored_images", "total_size_of_stored_images")
    assert rows(customer_totals_df, *columns) == [(1, 1, 5), (2, 3, 30), (2, 3, 30)]


def test_late_change_does_not_restore_deleted_asset(spark, feeder, output_dir):
    feed = feeder("stream_storage_mirror", storage_changes=[make_change(5, 20, None)])
    feed()
    for late_change in (
        make_change(4, 10, 20),
        make_change(3, 5, 10, received_at=now_plus(days=2)),
    ):
        mirror_df = feed(storage_changes=[late_change])
        assert rows(mirror_df, "image_size", "is_deleted", "last_change_id") == [
            (None, True, 5)
        ]
    assert rows(read_mirror(spark, output_dir)) == rows(mirror_df)


def test_late_change_merges_two_session_windows(feeder):
    initial_changes = [
        make_change(1, None, 1),
        make_change(3, 2, 3, now_plus(minutes=60)),
    ]
    feed = feeder("stream_recalculation_triggers", storage_changes=initial_changes)
    assert feed().count() == 2
    merged_df = feed(storage_changes=[make_change(2, 1, 2, now_plus(minutes=30))])
    assert rows(merged_df) == [
        (1, 1, NOW, now_plus(minutes=60), 3, now_plus(minutes=90))
    ]


def test_late_change_recomputes_quota_alert(feeder):
    feed = feeder(
        "stream_quota_crossings",
        storage_policies=[make_policy("default", None, 100)],
        customer_storage=[make_storage_total(1, None)],
        image_storage=[make_asset(1, 1, 90)],
        storage_changes=[make_change(2, 0, 20), make_change(3, 20, 40)],
    )
    columns = ("change_id", "bytes_before", "bytes_after")
    assert rows(feed(), *columns) == [(2, 90, 110)]
    assert rows(feed(storage_changes=[make_change(1, 10, 0)]), *columns) == [
        (3, 100, 120)
    ]


def test_storage_record_retracts_missing_record_finding_and_clears_state(feeder):
    images = [
        make_image(1, 1, asset_id=name, created_at=NOW) for name in ("prompt", "slow")
    ]
    feed = feeder("stream_unmeasured_images", images=images)
    assert rows(feed(), "reason") == [("no_record",)] * 2
    storage_records = [
        make_asset(1, 1, asset_id="prompt", last_checked=now_plus(hours=1)),
        make_asset(
            1, 1, asset_id="slow", last_checked=now_plus(hours=1, microseconds=1)
        ),
    ]
    assert rows(feed(image_storage=storage_records), "asset_id", "reason") == [
        ("slow", "late")
    ]
    assert feed.table("waiting").isEmpty()


def test_late_daily_metric_fills_gap_and_triggers_alarm(feeder):
    feed = feeder("stream_drift_alarms")
    assert feed(
        published_metrics=[make_metric(1, NOW), make_metric(2, now_plus(days=2))]
    ).isEmpty()
    alarms_df = feed(
        published_metrics=[
            make_metric(9, now_plus(days=1)),
            make_metric(0, now_plus(days=3)),
        ]
    )
    columns = ("first_date", "last_date", "peak_value")
    assert rows(alarms_df, *columns) == [(date(2025, 6, 1), date(2025, 6, 3), 9)]
