"""Tests for consecutive job runs, failure handling and recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import ArithmeticException

from tests.support.comparing import (
    assert_matches_sql_definition,
    to_expected_rows,
    rows,
)
from tests.support.tables import (
    add_file,
    make_adjunct,
    make_asset,
    make_images,
    make_space_counter,
    make_storage_total,
)
from trueup.catalog import JOBS
from trueup.jobs.live_cleanup import clean_up_live
from trueup.jobs.recovery import RecoveryError, restart_after_stop
from trueup.jobs.schedule import scheduled_run
from trueup.options import MetricOptions, Options
from trueup.sources.inputs import InputError
from trueup.sources.store import VersionedStore

UNREACHABLE_METRIC_OPTIONS = MetricOptions(folder="unreachable://metrics")


@pytest.fixture
def input_dir(given):
    return given(
        images=make_images(1, 1, 3),
        entity_counters=[make_space_counter(1, "1", 1)],
        image_storage=[make_asset(1, 1, 10)],
        customer_storage=[make_storage_total(1, 1)],
    )


@pytest.fixture
def commits(spark, output_dir):
    return lambda table: VersionedStore(spark, f"{output_dir}/{table}").latest().number


@pytest.fixture
def counter_drift_by_run(spark, output_dir):
    def read_drift_metrics():
        metrics_df = spark.read.parquet(f"{output_dir}/published_metrics.parquet")
        return rows(
            metrics_df.filter("metric_name = 'SpaceTotalDelta'"),
            "run_id",
            "metric_value",
        )

    return read_drift_metrics


def test_live_cleanup_deletes_only_listed_candidates_that_are_still_zero(
    spark, given, output_dir, commits
):
    candidates = [make_space_counter(1, scope, 0) for scope in ("1", "2", "3")]
    input_dir = given(entity_counters=[*candidates, make_space_counter(1, "4", 1)])
    args = (spark, input_dir, output_dir, Options(run_id="june"))
    assert rows(clean_up_live(*args), "current_value", "is_deleted") == [(0, False)] * 3
    assert commits("entity_counters") == 0

    retained_counters = [
        make_space_counter(1, "2", -1),
        make_space_counter(1, "4", 0),
        make_space_counter(1, "5", 0),
    ]
    updated_dir = given(entity_counters=[candidates[0], *retained_counters])
    store = VersionedStore(spark, f"{output_dir}/entity_counters")
    with store.latest().draft("application") as draft:
        draft.write(
            entity_counters=spark.read.parquet(f"{updated_dir}/entity_counters.parquet")
        )
    draft.commit()
    report_df = clean_up_live(*args, delete=True)
    columns = ("counter_scope", "current_value", "is_deleted")
    assert rows(report_df, *columns) == [
        ("1", 0, True),
        ("2", -1, False),
        ("3", None, False),
    ]
    assert rows(store.latest().read("entity_counters")) == to_expected_rows(
        *retained_counters
    )
    assert rows(store.latest().read("deleted_space_counters")) == [(1, "1")]


@pytest.mark.parametrize(
    "name",
    [
        "scheduled_run",
        "total_row_repair",
        "storage_changes_merge",
        "touched_spaces_recalculation",
        "storage_facts_repair",
    ],
)
def test_dry_run_does_not_modify_tables(spark, input_dir, output_dir, name):
    options = Options(dry_run=True, metrics=MetricOptions(enabled=False))
    JOBS[name](spark, input_dir, output_dir, options)
    assert [path.name for path in Path(output_dir).iterdir()] == ["dry_runs"]


def test_scheduled_run_reads_options_from_environment(
    spark, input_dir, output_dir, monkeypatch, commits, counter_drift_by_run
):
    monkeypatch.setenv("RUN_ID", "tonight")
    summary_df = scheduled_run(spark, input_dir, output_dir, jobs=["counters"])
    assert rows(summary_df.filter("rows_changed > 0")) == [
        ("entity_counters", "space", 1, 0, 1, 1)
    ]
    assert (commits("entity_counters"), commits("customer_storage")) == (1, 0)
    assert counter_drift_by_run() == [("tonight", 2)]


def test_missing_input_aborts_both_jobs_before_any_write(spark, tmp_path, output_dir):
    for table in ("images", "entity_counters", "image_storage", "customer_storage"):
        add_file(tmp_path, table, [])
    with pytest.raises(InputError, match="adjuncts"):
        scheduled_run(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()


def test_sum_overflow_fails_only_affected_job(spark, input_dir, output_dir, commits):
    add_file(input_dir, "image_storage", [make_asset(1, 1, 2**63 - 1)])
    with pytest.raises(ArithmeticException):
        scheduled_run(spark, input_dir, output_dir)
    assert (commits("entity_counters"), commits("customer_storage")) == (1, 0)


def test_recovery_check_writes_all_outputs_on_every_attempt_with_edge_case_rows(
    spark, given, output_dir
):
    # Synthetic data: fact rows without a space, unparseable IDs and duplicate rows.
    input_dir = given(
        images=[
            *make_images(1, 1, 3),
            *make_images(None, 1, 1),
            *make_images(1, None, 1),
        ],
        entity_counters=[
            make_space_counter(1, "1", 1),
            make_space_counter(1, "01", None),
        ],
        image_storage=[
            make_asset(1, 1, 10),
            make_asset(1, 1, None),
            make_asset(1, None, 7),
        ],
        adjuncts=[make_adjunct("1/1/a"), make_adjunct(None), make_adjunct("")] * 2,
        customer_storage=[make_storage_total(1, 1)] * 2,
    )
    metrics_df = restart_after_stop(spark, input_dir, output_dir)
    assert_matches_sql_definition("restart_after_stop", metrics_df, input_dir)

    [recovery_dir] = Path(output_dir).iterdir()
    quarantine_counts = {
        "entity_counters": {"quarantined_images": 2},
        "customer_storage": {"quarantined_storage": 1, "quarantined_adjuncts": 4},
    }
    for table, counts in quarantine_counts.items():
        for name in (table, "report", "metrics", "summary", *counts):
            output_paths = recovery_dir.glob(f"{table}/data/*-{name}-*")
            assert sorted(path.name.partition("-")[0] for path in output_paths) == [
                "1",
                "1",
                "2",
            ]
        for version in VersionedStore(spark, f"{recovery_dir}/{table}").history(2):
            assert {name: version.read(name).count() for name in counts} == counts


def test_recovery_check_detects_lost_commit(spark, input_dir, monkeypatch):
    monkeypatch.setattr(VersionedStore, "add", lambda store, draft: draft)
    with pytest.raises(RecoveryError, match="commit was lost"):
        restart_after_stop(spark, input_dir)


def test_recovery_check_detects_restart_that_commits_different_rows(
    spark, input_dir, monkeypatch
):
    original_add = VersionedStore.add

    def add_with_duplicate_rows(store, draft):
        table = Path(store.folder).name
        draft.write(**{table: draft.read(table).union(draft.read(table))})
        return original_add(store, draft)

    monkeypatch.setattr(VersionedStore, "add", add_with_duplicate_rows)
    with pytest.raises(RecoveryError, match="another table"):
        restart_after_stop(spark, input_dir)
