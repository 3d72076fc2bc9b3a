"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import trueup
from tests.support.comparing import to_expected_rows, rows
from tests.support.tables import (
    now_plus,
    make_change,
    make_images,
    make_space_counter,
    make_storage_total,
)
from trueup.catalog import REPORTS
from trueup.cli import main


@pytest.fixture
def input_dir(given):
    return given(
        images=make_images(1, 1, 3),
        entity_counters=[
            make_space_counter(1, "1", 1),
            make_space_counter(1, "stale", 0),
        ],
        customer_storage=[make_storage_total(1, 1, 4)],
        storage_changes=[make_change(1, None, 4321)],
    )


@pytest.fixture
def folders(input_dir, output_dir):
    return "--input", input_dir, "--output", output_dir


@pytest.fixture
def cli(spark, capsys):
    """Return a helper that runs a command, asserts that it succeeds and returns its stdout."""

    def run(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run


def test_run_can_be_listed_and_read_by_version(
    spark, cli, folders, output_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv("RUN_ID", "overruled")
    monkeypatch.setenv("RUN_TIME", "2025-06-02")
    store_path = f"{output_dir}/customer_storage"
    assert "rows_changed" in cli(
        "run", *folders, "--only", "storage", "--run-id", "tonight"
    )
    assert cli("history", store_path).startswith(
        "1\tcustomer_storage_recalculator.run.tonight\t"
    )
    cli("job", "total_row_repair", *folders)
    cli(
        "read",
        store_path,
        "customer_storage",
        "--version",
        1,
        "--save",
        tmp_path / "copy",
    )
    saved_df = spark.read.parquet(str(tmp_path / "copy"))
    assert rows(saved_df) == to_expected_rows(
        make_storage_total(1, 1, calculated=now_plus(days=1))
    )
    assert cli("unused", store_path, "--versions", 1).startswith(
        f"{store_path}/data/1-customer_storage-"
    )


def test_cleanup_is_dry_run_without_delete_flag(cli, folders, output_dir):
    store_path = f"{output_dir}/entity_counters"
    assert "stale" in cli("cleanup", *folders)
    assert cli("history", store_path) == ""
    assert "stale" in cli("cleanup", *folders, "--delete")
    assert "stale" not in cli("read", store_path, "entity_counters")


def test_report_stream_and_rehearse_commands_print_results(cli, input_dir, folders):
    assert "4321" in cli("report", "daily_storage_usage", "--input", input_dir)
    assert "4321" in cli(
        "stream", "stream_hourly_changes", *folders, "--files-per-batch", 5
    )
    assert "4321" in cli("rehearse", "daily_run_replay", *folders)


def test_score_requires_trained_model(cli, folders):
    assert main(["score", *folders]) == 1
    cli("job", "drift_risk_model", *folders)
    assert "risk" in cli("score", *folders)


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.splitlines())


def test_failed_job_exits_with_nonzero_status(tmp_path):
    process = subprocess.run(
        [
            sys.executable,
            "-m",
            "trueup",
            "run",
            "--input",
            "nowhere",
            "--output",
            "output",
        ],
        cwd=tmp_path,
        env=os.environ
        | {
            "PYTHONPATH": str(Path(trueup.__file__).parent.parent),
            "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
        },
        capture_output=True,
        text=True,
        timeout=300,
        check=False,
    )
    assert process.returncode == 1
    assert "cannot read images" in process.stderr
    assert not (tmp_path / "output").exists()
