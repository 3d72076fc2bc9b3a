"""Shared batch job lifecycle: read inputs, stage outputs, commit, and publish metrics.

A job can safely be interrupted at any point. Before the commit nothing is visible, and a retry
starts over. After it, the snapshot holds the metrics, measured against the previous table, and the
next run publishes them. If the snapshot must be delivered to an external system, publishing waits
for delivery: the next run detects unrepaired drift again, and it must not be double-counted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from trueup.concurrency import map_concurrently
from trueup.jobs.metrics import MetricsTable
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.sources.inputs import read_table, table_fingerprint, table_path
from trueup.sources.schemas import FACT_TABLES, PUBLISHED_METRICS, Table
from trueup.sources.scratch import output_folder
from trueup.sources.store import Transaction, VersionedStore, Snapshot

log = logging.getLogger(__name__)

# Snapshot status markers: delivered to the external system, and no metrics left to publish.
_DELIVERED, _SETTLED = "delivered", "settled"


@dataclass(frozen=True)
class Job:
    """A unit of work that is committed atomically.

    Attributes:
        build: ``build(draft, options, *tables)`` writes the outputs, given the tables in ``reads``.
        maintains: The table this job updates. Jobs that maintain the same table share a store, so
            each starts from the latest commit and cannot silently overwrite another's changes.
            Any other job gets its own store.
        deliver: Sends a committed snapshot to an external system. It may be called again on
            restart, and is never called in a dry run.
    """

    name: str
    reads: Sequence[Table]
    build: Callable[..., None]
    maintains: Table | None = None
    deliver: Callable[[Snapshot], None] | None = None


class Run:
    """Execution context for a single run of one or more jobs."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str | None,
        output_dir: str | None = None,
        options: Options = DEFAULT_OPTIONS,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_folder(spark, output_dir)
        self.options = replace(options, run_id=options.run_id or uuid.uuid4().hex)
        self.metrics = MetricsTable(
            spark,
            options.metrics.folder or table_path(self.output_dir, PUBLISHED_METRICS),
        )
        self._inputs: dict[str, DataFrame] = {}

    def with_options(self, **overrides: object) -> Run:
        return Run(
            self.spark,
            self.input_dir,
            self.output_dir,
            replace(self.options, **overrides),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of ``table``, falling back to the input directory.

        Committed facts are ignored if the input they were derived from has since changed.
        """
        if not self.options.from_input:
            snapshot = VersionedStore(
                self.spark, f"{self.output_dir}/{table.name}"
            ).latest()
            if table.name in snapshot and not self._is_superseded(snapshot, table):
                return snapshot.read(table.name)
        if table.name not in self._inputs:
            self._inputs[table.name] = read_table(self.spark, self.input_dir, table)
        return self._inputs[table.name]

    def read_all(self, tables: Sequence[Table]) -> list[DataFrame]:
        return map_concurrently(self.spark, self.read, tables)

    def store(self, job: Job) -> VersionedStore:
        """Return the job's store. Dry runs use a separate path that is never read as job input."""
        base_dir = (
            f"{self.output_dir}/dry_runs" if self.options.dry_run else self.output_dir
        )
        return VersionedStore(self.spark, f"{base_dir}/{(job.maintains or job).name}")

    def label(self, job: Job) -> str:
        run_type = "dry-run" if self.options.dry_run else "run"
        return f"{job.name}.{run_type}.{self.options.run_id}"

    def prepare(self, job: Job) -> Transaction:
        """Stage the job's outputs and return the uncommitted transaction."""
        with self.store(job).latest().draft(self.label(job)) as draft:
            if job.maintains in FACT_TABLES:
                draft.notes["input"] = table_fingerprint(
                    self.spark, self.input_dir, job.maintains
                )
            draft.notes["awaits_delivery"] = (
                bool(job.deliver) and not self.options.dry_run
            )
            job.build(draft, self.options, *self.read_all(job.reads))
        return draft

    def execute(self, job: Job) -> Snapshot:
        """Run the job to completion, resuming from any earlier attempt with the same run id."""
        store, label = self.store(job), self.label(job)
        snapshot = store.labelled(label) or self.prepare(job).commit()
        log.info("%s is version %d of %s", label, snapshot.number, store.folder)
        if job.deliver and not self.options.dry_run:
            job.deliver(snapshot)
            store.mark(snapshot.number, _DELIVERED)
        if self.options.metrics.enabled:
            self._publish_all_due(store)
        return snapshot

    def table_after(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Return ``table`` as of ``snapshot``, or the unchanged table in a dry run."""
        return self.read(table) if self.options.dry_run else snapshot.read(table.name)

    def maintained(self, job: Job) -> DataFrame:
        """Execute the job and return the table that it maintains."""
        return self.table_after(self.execute(job), job.maintains)

    def published(self, job: Job) -> DataFrame:
        """Execute the job and return its metrics, read back from the metrics table."""
        return self.metrics.read(self.execute(job))

    def _is_superseded(self, snapshot: Snapshot, table: Table) -> bool:
        if "input" not in snapshot.notes:
            return False
        fingerprint = table_fingerprint(self.spark, self.input_dir, table)
        return fingerprint is not None and fingerprint != snapshot.notes["input"]

    def _publish_all_due(self, store: VersionedStore) -> None:
        delivered_versions = store.marked(_DELIVERED)
        for snapshot in store.unmarked(_SETTLED):
            if snapshot.number in delivered_versions or not snapshot.notes.get(
                "awaits_delivery"
            ):
                if "metrics" in snapshot.written:
                    self.metrics.publish(snapshot)
                store.mark(snapshot.number, _SETTLED)
