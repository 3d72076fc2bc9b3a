"""Tests for option validation and parsing from environment variables."""

from datetime import UTC, datetime

import pytest

from trueup.options import MetricOptions, Options


def test_defaults_enable_commits_and_metrics():
    before = datetime.now(UTC)
    options = Options.from_environment({})
    assert not options.dry_run
    assert options.metrics.enabled
    assert options.metrics.app_version == "1.0"
    assert before <= options.run_time <= datetime.now(UTC)


@pytest.mark.parametrize("text", ["true", "TRUE", "True", "t", "T", "1"])
def test_truthy_values_enable_flag(text):
    assert Options.from_environment({"DRY_RUN": text}).dry_run


@pytest.mark.parametrize("text", ["false", "0", "", "yes", "on", " true"])
def test_other_values_disable_flag(text):
    assert not Options.from_environment({"ENABLE_METRICS": text}).metrics.enabled


def test_parses_all_options_from_environment():
    environment = {
        "RUN_TIME": "2025-03-04T05:06:07",
        "RUN_ID": "nightly-2025.03.04",
        "FROM_INPUT": "1",
        "METRICS_DIR": "/metrics",
        "METRICS_NAMESPACE": "storage",
        "DATABASE_NAME": "staging",
        "APP_VERSION": "2.1",
        "METRIC_NAMES": "SpaceTotalDelta=Drift, CustomerDeleteMetrics = Stale",
    }
    metric_names = {"SpaceTotalDelta": "Drift", "CustomerDeleteMetrics": "Stale"}
    assert Options.from_environment(environment) == Options(
        run_time=datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC),
        run_id="nightly-2025.03.04",
        from_input=True,
        metrics=MetricOptions(
            True, "/metrics", "storage", "staging", "2.1", metric_names
        ),
    )


@pytest.mark.parametrize(
    ("environment", "complaint"),
    [
        ({"DATABASE_NAME": " "}, "database name"),
        ({"RUN_ID": "../up"}, "run id"),
        ({"METRIC_NAMES": "SpaceTotalDelta"}, "pairs"),
        ({"RUN_TIME": "tonight"}, "isoformat"),
    ],
)
def test_rejects_invalid_options(environment, complaint):
    with pytest.raises(ValueError, match=complaint):
        Options.from_environment(environment)


def test_database_name_is_optional_when_metrics_are_disabled():
    assert not MetricOptions(enabled=False, database_name="").enabled


def test_run_time_must_be_timezone_aware():
    with pytest.raises(ValueError, match="time zone"):
        Options(run_time=datetime(2025, 1, 1))
