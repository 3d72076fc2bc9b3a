"""Tests for reading input tables and storing intermediate results."""

import subprocess
import sys
import time
from pathlib import Path
from textwrap import dedent
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.comparing import rows
from tests.support.tables import NOW
from trueup.concurrency import map_concurrently
from trueup.sources.inputs import InputError, read_table, find_schema_mismatches
from trueup.sources.schemas import LONG, STORAGE_CHANGES, TEXT, TIME, Table, struct
from trueup.sources.scratch import scratch_space, shared_folder

EVENTS = Table("events", struct(n=LONG, at=TIME))


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(**columns):
        pq.write_table(pa.table(columns), tmp_path / "events.parquet")
        return read_table(spark, str(tmp_path), EVENTS)

    return write_and_read


def session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    get_checkpoint_dir = spark.sparkContext.getCheckpointDir = Mock(return_value=None)
    spark.sparkContext.setCheckpointDir = (
        lambda path: get_checkpoint_dir.configure_mock(return_value=path)
    )
    return spark


def test_read_table_accepts_narrow_integers_naive_timestamps_and_extra_columns(read):
    events_df = read(
        extra=["x"], at=[NOW.replace(tzinfo=None)], n=pa.array([7], pa.int32())
    )
    assert events_df.schema == EVENTS.schema
    assert rows(events_df) == [(7, NOW)]


def test_partitioned_table_returns_only_declared_columns(spark, tmp_path):
    events = pa.table({"n": [7], "at": [NOW], "region": ["north"]})
    pq.write_to_dataset(
        events, tmp_path / "events.parquet", partition_cols=["region", "n"]
    )
    assert rows(read_table(spark, str(tmp_path), EVENTS)) == [(7, NOW)]


def test_reports_all_schema_mismatches_in_one_error(read):
    with pytest.raises(
        InputError, match="events.n is string, not bigint; events.at is missing"
    ):
        read(n=["7"])


def test_schema_validation_checks_nested_fields():
    expected_schema = STORAGE_CHANGES.schema["old_sizes"].dataType
    assert find_schema_mismatches(
        struct(image_size=LONG, thumbnail_size=TEXT), expected_schema, "old"
    ) == [
        "old.thumbnail_size is string, not bigint",
        "old.adjunct_size is missing",
    ]


def test_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="cannot read events"):
        read_table(spark, str(tmp_path), EVENTS)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert shared_folder(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


def test_shared_folder_falls_back_to_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = session("local[2]", None)
    assert shared_folder(spark) == shared_folder(spark) == str(*tmp_path.iterdir())


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session(master, None))


def test_scratch_space_removes_only_its_own_directory(spark):
    with scratch_space(spark) as outer:
        materialized_df = outer.keep(spark.range(3))
        with pytest.raises(ZeroDivisionError), scratch_space(spark) as inner:
            inner.keep(spark.range(1))
            raise ZeroDivisionError
        assert not Path(inner.folder).exists()
        assert rows(materialized_df) == [(0,), (1,), (2,)]


def test_materialized_tables_are_deleted_on_application_exit(tmp_path):
    (tmp_path / "another").mkdir()
    script = f"""
        from glob import glob
        from tests.support.sessions import local_session
        from trueup.sources.scratch import keep
        with local_session(None, {{"spark.checkpoint.dir": {str(tmp_path)!r}}}) as spark:
            assert keep(spark.range(2)).count() + keep(spark.range(3)).count() == 5
            assert len(glob("{tmp_path}/trueup-*")) == 1
    """
    subprocess.run(
        [sys.executable, "-c", dedent(script)],
        check=True,
        cwd=Path(__file__).parents[1],
    )
    deadline = time.monotonic() + 60
    while any(tmp_path.glob("trueup-*")) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not any(tmp_path.glob("trueup-*"))
    assert (tmp_path / "another").exists()


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark,
            lambda n: completed_counts.append(spark.range(6 // n).count()),
            [0, 2, 3],
        )
    assert sorted(completed_counts) == [2, 3]
