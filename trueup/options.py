"""Job run options and their parsing from scheduler-provided environment variables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

# A fixed default timestamp keeps function calls deterministic. Scheduled runs and the CLI use
# the current time instead.
DEFAULT_RUN_TIME = datetime(2025, 6, 1, tzinfo=UTC)

# Strings parsed as true (case-insensitive). Any other value is false.
_TRUTHY_VALUES = ("true", "t", "1")


@dataclass(frozen=True)
class MetricOptions:
    """Configuration for publishing drift metrics.

    Attributes:
        folder: Metrics table path. Defaults to ``published_metrics.parquet`` in the output folder.
        names: Overrides for published metric names, keyed by default name.
    """

    enabled: bool = True
    folder: str | None = None
    namespace: str = "trueup"
    database_name: str = "assets"
    app_version: str = "1.0"
    names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.enabled and not self.database_name.strip():
            raise ValueError("metrics need a database name")


@dataclass(frozen=True)
class Options:
    """Configuration for a job run.

    Attributes:
        dry_run: Report and publish metrics without modifying the tables.
        run_time: Timestamp applied to all rows and metrics produced by the run.
        run_id: Idempotency key. A job that has already committed under this id is skipped, so
            scheduler retries are safe. Without an id, every call is a new run.
        from_input: Read all tables from the input folder, even those that an earlier run has
            committed to the output folder. Useful for a fresh nightly database snapshot.
    """

    dry_run: bool = False
    run_time: datetime = DEFAULT_RUN_TIME
    run_id: str | None = None
    from_input: bool = False
    metrics: MetricOptions = field(default_factory=MetricOptions)

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("the run time needs a time zone")
        if self.run_id is not None and not re.fullmatch(
            r"[\w.-]+", self.run_id, re.ASCII
        ):
            raise ValueError("a run id consists of letters, digits, '_', '.' and '-'")

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> Options:
        get_env = environment.get
        return cls(
            dry_run=parse_bool(get_env("DRY_RUN", "false")),
            run_time=parse_time(get_env("RUN_TIME")),
            run_id=get_env("RUN_ID"),
            from_input=parse_bool(get_env("FROM_INPUT", "false")),
            metrics=MetricOptions(
                enabled=parse_bool(get_env("ENABLE_METRICS", "true")),
                folder=get_env("METRICS_DIR"),
                namespace=get_env("METRICS_NAMESPACE", MetricOptions.namespace),
                database_name=get_env("DATABASE_NAME", MetricOptions.database_name),
                app_version=get_env("APP_VERSION", MetricOptions.app_version),
                names=parse_key_value_pairs(get_env("METRIC_NAMES", "")),
            ),
        )


DEFAULT_OPTIONS = Options()


def parse_bool(text: str) -> bool:
    return text.lower() in _TRUTHY_VALUES


def parse_time(text: str | None) -> datetime:
    """Parse an ISO 8601 timestamp (UTC by default). Without ``text``, return the current time."""
    timestamp = datetime.fromisoformat(text) if text else datetime.now(UTC)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_key_value_pairs(text: str) -> dict[str, str]:
    """Parse a string of the form ``a=b,c=d`` into a dict."""
    pairs = [
        [part.strip() for part in pair.split("=")]
        for pair in text.split(",")
        if pair.strip()
    ]
    if any(len(pair) != 2 or not all(pair) for pair in pairs):
        raise ValueError(f"expected pairs like a=b,c=d, not {text!r}")
    return dict(pairs)
