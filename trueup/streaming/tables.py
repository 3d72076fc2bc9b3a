"""Partitioned tables for which each batch reads and overwrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.functions.times import utc_date
from trueup.operators.joins import anti_join
from trueup.operators.totals import union_all
from trueup.sources.parts import PartitionOverwrite
from trueup.sources.schemas import Table
from trueup.sources.store import Transaction


def hash_partition(txn: Transaction, *keys: Column | str) -> Column:
    """Partition long-lived rows by key hash. The partition count is fixed at stream creation."""
    return F.pmod(F.xxhash64(*keys), F.lit(txn.notes["partitions"]))


def day_partition(timestamp_col: str) -> Column:
    """Partition history by UTC day. A batch touches only recent days, regardless of table size."""
    return F.unix_date(utc_date(timestamp_col))


@dataclass(frozen=True)
class AffectedPartitions:
    """The table partitions affected by a batch, along with their existing ``rows``."""

    rows: DataFrame
    partition: Column
    numbers: Sequence[int]

    @classmethod
    def of(
        cls, txn: Transaction, table: Table, partition: Column, batch: DataFrame
    ) -> AffectedPartitions:
        """Read the partitions ``batch`` maps to, bounded by the number of days or hash buckets."""
        partition_ids = [
            partition_id
            for (partition_id,) in batch.select(partition).distinct().collect()
        ]
        return cls(txn.read_or_empty(table, partition_ids), partition, partition_ids)

    def replaced_by(self, rows: DataFrame) -> PartitionOverwrite:
        return PartitionOverwrite(
            rows.select(*self.rows.columns), self.partition, self.numbers
        )

    def upserted(
        self, updates: DataFrame, keys: Sequence[str], deletes: DataFrame | None = None
    ) -> PartitionOverwrite:
        """Drop all rows matching ``updates`` or ``deletes`` on ``keys``, then add ``updates``."""
        stale_keys = (
            updates
            if deletes is None
            else union_all(updates.select(*keys), deletes.select(*keys))
        )
        return self.replaced_by(
            union_all(anti_join(self.rows, stale_keys, keys), updates)
        )


def upsert(
    txn: Transaction,
    table_name: str,
    partition: Column,
    updates: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
) -> PartitionOverwrite:
    """Apply ``AffectedPartitions.upserted`` to a table that the batch does not otherwise read."""
    batch = updates if deletes is None else union_all(updates, deletes)
    affected = AffectedPartitions.of(
        txn, Table(table_name, updates.schema), partition, batch
    )
    return affected.upserted(updates, keys, deletes)
