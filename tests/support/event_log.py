"""Execution metrics parsed from the Spark event log."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


def event_log_settings(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }


@dataclass
class ExecutionStats:
    """Physical plan operators, input and shuffle row counts, and per-stage metrics."""

    operators: set[str] = field(default_factory=set)
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_by_table: Counter[str] = field(default_factory=Counter)
    tables_by_metric: dict[int, str] = field(default_factory=dict)
    runs_by_stage: Counter[int] = field(default_factory=Counter)
    shuffled_by_stage: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )

    def add(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            self._add_plan(event["sparkPlanInfo"])
        elif event["Event"] == "SparkListenerStageSubmitted":
            # Key by the final RDD ID, since a recomputed stage may get a new stage ID.
            self.runs_by_stage[event["Stage Info"]["RDD Info"][0]["RDD ID"]] += 1
        elif metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            self.shuffled_by_stage[event["Stage ID"]].append(shuffle_rows_read)
            self.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            for metric in event["Task Info"]["Accumulables"]:
                if table := self.tables_by_metric.get(metric["ID"]):
                    self.rows_by_table[table] += int(metric["Update"])

    def _add_plan(self, plan: dict) -> None:
        self.operators.add(plan["nodeName"])
        table_match = re.search(
            r"/(\w+)\.parquet]", plan["metadata"].get("Location", "")
        )
        if table_match and plan["metadata"]["Format"] == "Parquet":
            [row_metric] = [
                m for m in plan["metrics"] if m["name"] == "number of output rows"
            ]
            self.tables_by_metric[row_metric["accumulatorId"]] = table_match[1]
        for child in plan["children"]:
            self._add_plan(child)


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[ExecutionStats]:
    """Record execution stats for the block. The yielded stats are populated on exit."""
    [path] = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus = spark._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = path.stat().st_size
    stats = ExecutionStats()
    yield stats
    listener_bus.waitUntilEmpty()
    with path.open() as log:
        log.seek(start_offset)
        for line in log:
            if line.startswith('{"Event"') and line.endswith("\n"):
                stats.add(json.loads(line))
