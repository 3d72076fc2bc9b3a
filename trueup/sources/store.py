"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet supports neither updates nor safe overwrites, so every write goes to a new directory
and a versioned manifest lists the directories that make up each table::

    <store>/data/<number>-<table>-<id>/         immutable data files
    <store>/versions/<number>/manifest.json
    <store>/marks/<marker>/<number>/            empty marker directory that tags the version

Publishing the manifest commits the version. Until then readers see the previous version, and an
interrupted write leaves only unreferenced directories.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from trueup.concurrency import map_concurrently
from trueup.sources.files import HadoopFiles
from trueup.sources.parts import TableContent, TableLayout, TableFolders
from trueup.sources.schemas import Table
from trueup.sources.scratch import ScratchSpace, scratch_space


class CommitConflictError(Exception):
    """Another run committed first, so this transaction is based on a stale snapshot."""


@dataclass
class Snapshot:
    """A consistent view of all tables in a store at one version.

    Attributes:
        label: Identifies the run or batch that created this version.
        written: Tables written in this version. The rest carry over from the previous version.
        notes: Small metadata values that the writer needs after a restart.
    """

    store: VersionedStore
    number: int
    label: str
    layouts: dict[str, TableLayout]
    written: list[str]
    notes: dict[str, int | str]

    def __contains__(self, name: str) -> bool:
        return name in self.layouts

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        if name not in self:
            raise LookupError(
                f"version {self.number} of {self.store.folder} has no table {name}"
            )
        return self.store.parts.load(self.layouts[name], partitions)

    def read_or_empty(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        if table.name in self:
            return self.read(table.name, partitions)
        return table.empty(self.store.spark)

    @contextmanager
    def draft(self, label: str) -> Iterator[Transaction]:
        """Begin a transaction for the next version. Its scratch space is deleted on exit."""
        with scratch_space(self.store.spark) as scratch:
            yield Transaction(
                self.store, self.number + 1, label, dict(self.layouts), [], {}, scratch
            )


@dataclass
class Transaction(Snapshot):
    """An uncommitted version. It can read its own writes, which are invisible to other readers."""

    scratch: ScratchSpace

    def write(self, **tables: TableContent | None) -> None:
        """Write full tables or partition overwrites concurrently, skipping tables set to None."""

        def save_table(name: str) -> TableLayout:
            prefix = f"{self.number}-{name}"
            return self.store.parts.save(prefix, tables[name], self.layouts.get(name))

        names = [name for name, content in tables.items() if content is not None]
        self.layouts.update(
            zip(
                names,
                map_concurrently(self.store.spark, save_table, names),
                strict=True,
            )
        )
        self.written.extend(names)

    def commit(self) -> Snapshot:
        return self.store.add(self)


class VersionedStore:
    """A versioned set of tables under one directory. Version 0 has no tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = HadoopFiles(spark, folder)
        self.parts = TableFolders(spark, self._files, f"{self.folder}/data")
        self._newest = max(
            map(int, self._files.names(f"{self.folder}/versions")), default=0
        )

    def latest(self) -> Snapshot:
        return self.version(self._latest_number())

    def version(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self, 0, "", {}, [], {})
        manifest = json.loads(
            self._files.read_text(f"{self._path(version)}/manifest.json")
        )
        layouts = {
            name: TableLayout(**layout)
            for name, layout in manifest.pop("tables").items()
        }
        return Snapshot(self, version, layouts=layouts, **manifest)

    def history(self, limit: int) -> Iterator[Snapshot]:
        """Return the latest ``limit`` snapshots, newest first."""
        return map(self.version, range(self._latest_number(), 0, -1)[:limit])

    def labelled(self, label: str) -> Snapshot | None:
        """Return the snapshot committed with ``label`` regardless of age, or None if not found."""
        candidates = self.marked(_label_marker_path(label))
        snapshots = (
            self.version(version)
            for version in candidates
            if version <= self._latest_number()
        )
        return next(
            (snapshot for snapshot in snapshots if snapshot.label == label), None
        )

    def mark(self, version: int, marker: str) -> None:
        self._files.make_folder(f"{self.folder}/marks/{marker}/{version}")

    def marked(self, marker: str) -> set[int]:
        return set(map(int, self._files.names(f"{self.folder}/marks/{marker}")))

    def unmarked(self, marker: str) -> Iterator[Snapshot]:
        """Return all snapshots without ``marker``, oldest first."""
        versions = set(range(1, self._latest_number() + 1)) - self.marked(marker)
        return map(self.version, sorted(versions))

    def add(self, txn: Transaction) -> Snapshot:
        # Write the label marker first so every commit has one. Only the manifest is authoritative.
        self.mark(txn.number, _label_marker_path(txn.label))
        manifest = {
            "label": txn.label,
            "written": txn.written,
            "notes": txn.notes,
            "tables": {name: asdict(layout) for name, layout in txn.layouts.items()},
        }
        if not self._files.create_once(
            self._path(txn.number),
            lambda folder: self._files.write_text(
                f"{folder}/manifest.json", json.dumps(manifest)
            ),
        ):
            raise CommitConflictError(
                f"{self.folder} already has a version {txn.number}; run again"
            )
        return self.version(txn.number)

    def unused_folders(self, kept_versions: int) -> list[str]:
        """List data directories not used by the latest ``kept_versions`` or an open transaction.

        Nothing is deleted: the store's owner decides how long to retain versions for readers.
        """
        retained = list(self.history(kept_versions))
        latest_version = max((snapshot.number for snapshot in retained), default=0)
        layouts = (
            layout for snapshot in retained for layout in snapshot.layouts.values()
        )
        referenced_dirs = {
            path.partition("/")[0]
            for layout in layouts
            for path in layout.folders.values()
        }
        return sorted(
            f"{self.parts.folder}/{dir_name}"
            for dir_name in self._files.names(self.parts.folder)
            if dir_name not in referenced_dirs
            and int(dir_name.partition("-")[0]) <= latest_version
        )

    def _latest_number(self) -> int:
        # Streams add a version per batch, so list versions once and then only probe for new ones.
        while self._files.exists(self._path(self._newest + 1)):
            self._newest += 1
        return self._newest

    def _path(self, version: int) -> str:
        return f"{self.folder}/versions/{version}"


def _label_marker_path(label: str) -> str:
    return f"labels/{hashlib.sha256(label.encode()).hexdigest()}"
