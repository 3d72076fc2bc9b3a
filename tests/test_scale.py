"""Scalability tests: query plans spread hot keys across tasks and limit fact table scans.

Spark's size thresholds are lowered so that it plans the small tables as it would large ones.
"""

import re
import shutil
from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import assert_matches_sql_definition
from tests.support.event_log import event_log_settings, recorded_work
from tests.support.sessions import local_session
from tests.support.skewed_tables import (
    write_tables_with_duplicates,
    write_skewed_tables,
)
from tests.support.tables import add_file, now_plus, make_change, make_image
from trueup.catalog import ALL_ENTRIES
from trueup.operators.joins import lookup_join
from trueup.operators.ordered import with_lag
from trueup.streaming.mirror import read_mirror

LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.shuffle.compress": "false",
    "spark.stage.maxConsecutiveAttempts": "30",
}

UNSCALABLE_OPERATORS = re.compile("Cartesian|NestedLoop|Python|Pandas|InMemory")

# Stages with fewer rows are too small to measure skew reliably.
MIN_SKEW_CHECK_ROWS = 16_000


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    conf = LARGE_SCALE_CONF | event_log_settings(tmp_path_factory.mktemp("events"))
    with local_session(tmp_path_factory.mktemp("shared"), conf) as session:
        yield session


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory, large_sample_dir):
    return write_skewed_tables(tmp_path_factory.mktemp("skewed"), large_sample_dir)


@pytest.fixture(scope="module")
def repetitive_dir(tmp_path_factory, large_sample_dir):
    return write_tables_with_duplicates(
        tmp_path_factory.mktemp("repetitive"), large_sample_dir
    )


@pytest.fixture
def extendable(given, large_sample_dir):
    """Return a factory that copies tables from the large sample into an appendable input directory."""

    def create_input_dir(*tables):
        input_dir = given()
        for table in tables:
            shutil.copy(
                f"{large_sample_dir}/{table}.parquet", f"{input_dir}/{table}.parquet"
            )
        return input_dir

    return create_input_dir


def row_count(input_dir, table):
    return pq.read_metadata(f"{input_dir}/{table}.parquet").num_rows


def largest_task_share(metrics):
    stages = [
        task_rows
        for task_rows in metrics.shuffled_by_stage.values()
        if sum(task_rows) >= MIN_SKEW_CHECK_ROWS
    ]
    return max(max(task_rows) / sum(task_rows) for task_rows in stages)


def assert_correct_and_balanced(spark, name, input_dir):
    with recorded_work(spark) as metrics:
        assert_matches_sql_definition(
            name, ALL_ENTRIES[name](spark, input_dir), input_dir
        )
    assert largest_task_share(metrics) < 0.2
    assert not list(filter(UNSCALABLE_OPERATORS.search, metrics.operators))


@pytest.mark.parametrize(
    "name",
    [
        "customer_image_rollup",
        "customer_storage_reconciled",
        "touched_spaces_recalculation",
        "daily_run_replay",
        "order_totals_reconciliation",
        "drift_by_calculation_age",
        "adjunct_size_mismatches",
        "backup_comparison",
        "change_feed_gaps",
        "daily_storage_usage",
        "drift_metric_anomalies",
        "stream_storage_totals",
        "stream_recalculation_triggers",
        "stream_quota_crossings",
    ],
)
def test_hot_key_does_not_cause_task_skew(spark, skewed_dir, name):
    assert_correct_and_balanced(spark, name, skewed_dir)


@pytest.mark.parametrize("name", ["change_feed_gaps", "stream_hourly_changes"])
def test_duplicate_rows_do_not_cause_task_skew(spark, repetitive_dir, name):
    assert_correct_and_balanced(spark, name, repetitive_dir)


def test_lookup_join_against_aggregate_splits_hot_key(spark, skewed_dir):
    assets_df = spark.read.parquet(f"{skewed_dir}/image_storage.parquet")
    with recorded_work(spark) as metrics:
        lookup_join(
            assets_df, assets_df.groupBy("customer_id").count(), ["customer_id"]
        ).toArrow()
    assert largest_task_share(metrics) < 0.2


def test_lag_shuffles_only_hot_keys_twice(spark):
    events_df = spark.range(50_000).selectExpr(
        "if(id % 5 = 0, -1, id div 3) AS k", "id", "id AS v"
    )
    with recorded_work(spark) as metrics:
        with_lag(events_df, ["k"], "id", "v", opening=events_df.limit(0)).toArrow()
    assert metrics.rows_shuffled < 1.3 * 50_000
    assert (
        max(max(task_rows) for task_rows in metrics.shuffled_by_stage.values())
        < 50_000 / 10
    )


def test_plain_window_exceeds_skew_threshold(spark, skewed_dir):
    changes_df = spark.read.parquet(f"{skewed_dir}/storage_changes.parquet")
    with recorded_work(spark) as metrics:
        changes_df.selectExpr(
            "rank() OVER (PARTITION BY asset_id ORDER BY change_id)"
        ).toArrow()
    assert largest_task_share(metrics) > 0.3


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("customer_image_rollup", {"images": 1, "entity_counters": 4}),
        (
            "customer_storage_reconciled",
            {"image_storage": 1, "adjuncts": 1, "customer_storage": 2},
        ),
        ("space_changes", {"image_storage": 1, "adjuncts": 1, "customer_storage": 2}),
        (
            "customer_total_drift",
            {"image_storage": 1, "adjuncts": 1, "customer_storage": 2},
        ),
        ("top_drifted_spaces", {"image_storage": 1, "customer_storage": 1}),
    ],
)
def test_reused_aggregates_are_computed_once(spark, sample_dir, name, scans):
    with recorded_work(spark) as metrics:
        ALL_ENTRIES[name](spark, sample_dir).toArrow()
    row_counts = {table: row_count(sample_dir, table) for table in scans}
    assert max(metrics.runs_by_stage.values()) == 1
    assert (
        0
        < metrics.rows_read
        <= sum(scans[table] * row_counts[table] for table in scans)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("storage_facts_repair", {"images": 1, "image_storage": 1, "adjuncts": 1}),
        ("daily_run_replay", {"image_storage": 2}),
        ("restart_after_stop", {"images": 1, "image_storage": 1, "adjuncts": 1}),
    ],
)
def test_multi_output_jobs_do_not_rescan_fact_tables_per_output(
    spark, sample_dir, name, scans
):
    with recorded_work(spark) as metrics:
        ALL_ENTRIES[name](spark, sample_dir).toArrow()
    for table, scan_count in scans.items():
        assert metrics.rows_by_table[table] == scan_count * row_count(sample_dir, table)


def test_unchanged_assets_are_not_shuffled(spark, extendable, large_sample_dir):
    input_dir = extendable("image_storage")
    name = "touched_spaces_recalculation"
    feed = pq.read_table(f"{large_sample_dir}/storage_changes.parquet")
    add_file(input_dir, "storage_changes", feed.slice(0, 100).to_pylist())
    with recorded_work(spark) as metrics:
        assert_matches_sql_definition(
            name, ALL_ENTRIES[name](spark, input_dir), input_dir
        )
    assert metrics.rows_shuffled < row_count(large_sample_dir, "image_storage") / 50


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_entity_counters", ["images", "entity_counters"]),
        ("stream_storage_totals", ["storage_changes", "customer_storage"]),
        ("stream_storage_mirror", ["image_storage", "storage_changes"]),
        ("stream_hourly_changes", ["storage_changes"]),
        ("stream_recalculation_triggers", ["storage_changes"]),
    ],
)
def test_single_row_batch_reads_and_shuffles_few_rows_even_when_late(
    spark, extendable, large_sample_dir, output_dir, name, tables
):
    input_dir = extendable(*tables)
    total_rows = row_count(large_sample_dir, tables[-1])
    ALL_ENTRIES[name](spark, input_dir, output_dir)
    for change_id, event_time in ((10**9, now_plus(days=40)), (-1, now_plus(hours=1))):
        add_file(
            input_dir, "storage_changes", [make_change(change_id, None, 5, event_time)]
        )
        add_file(input_dir, "images", [make_image(1, 1)])
        with recorded_work(spark) as metrics:
            result_df = ALL_ENTRIES[name](spark, input_dir, output_dir)
        assert 0 < metrics.rows_read < total_rows / 4
        assert metrics.rows_shuffled < total_rows / 4
    assert_matches_sql_definition(name, result_df, input_dir)


def test_read_mirror_does_not_shuffle_base_snapshot(spark, extendable, output_dir):
    input_dir = extendable("image_storage")
    add_file(input_dir, "storage_changes", [make_change(1, None, 5)])
    ALL_ENTRIES["stream_storage_mirror"](spark, input_dir, output_dir)
    with recorded_work(spark) as metrics:
        assert_matches_sql_definition(
            "stream_storage_mirror", read_mirror(spark, output_dir), input_dir
        )
    assert metrics.rows_shuffled < 10


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        (
            "space_image_counts",
            "ReadSchema: struct<customer_id:bigint,space_id:bigint>",
        ),
        ("fresh_space_totals", "ReadSchema: struct<asset_id:string,origin_url:string>"),
        ("fresh_space_totals", "Not(EqualTo(origin_url,))"),
        ("space_counter_deletion_candidates", "EqualTo(next_value,0)"),
        ("daily_storage_usage", "new_sizes:struct<image_size:bigint>"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys, name, wanted
):
    ALL_ENTRIES[name](spark, sample_dir).explain("formatted")
    assert wanted in capsys.readouterr().out


def test_change_deduplication_partitions_on_scalar_columns(
    spark, large_sample_dir, capsys
):
    ALL_ENTRIES["change_feed_gaps"](spark, large_sample_dir).explain("formatted")
    partitionings = re.findall(
        r"hashpartitioning\(.*change_id.*", capsys.readouterr().out
    )
    assert partitionings
    assert not any(re.search("sizes|state", columns) for columns in partitionings)


def test_batch_of_new_changes_does_not_scan_previously_seen_ids(
    spark, given, output_dir
):
    input_dir = given(
        storage_changes=[make_change(change_id, 1, 2) for change_id in range(5000)]
    )
    ALL_ENTRIES["stream_hourly_changes"](spark, input_dir, output_dir)
    add_file(input_dir, "storage_changes", [make_change(5000, 2, 3)])
    with recorded_work(spark) as metrics:
        ALL_ENTRIES["stream_hourly_changes"](spark, input_dir, output_dir)
    assert 0 < metrics.rows_read < 100


@pytest.mark.parametrize("name", ["stream_quota_crossings"])
def test_shuffle_file_loss_does_not_change_results(spark, sample_dir, name):
    jvm_context = spark._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    with recorded_work(spark) as metrics, ThreadPoolExecutor(1) as pool:
        future, disrupted_stages = (
            pool.submit(ALL_ENTRIES[name], spark, sample_dir),
            set(),
        )
        while wait([future], timeout=0.01).not_done and len(disrupted_stages) < 20:
            new_stages = (
                set(spark.sparkContext.statusTracker().getActiveStageIds())
                - disrupted_stages
            )
            if new_stages:
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost by the test"
                )
                disrupted_stages |= new_stages
    assert max(metrics.runs_by_stage.values()) > 1
    assert_matches_sql_definition(name, future.result(), sample_dir)
