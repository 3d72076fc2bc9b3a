"""Write a stream to a versioned store, committing each micro-batch atomically and exactly once."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from trueup.session import set_for_block, shuffle_partitions
from trueup.sources.inputs import read_tables, stream_table
from trueup.sources.schemas import Table
from trueup.sources.scratch import output_folder
from trueup.sources.store import Transaction, VersionedStore, Snapshot

log = logging.getLogger(__name__)

# State grows with key cardinality, so use RocksDB to keep it on disk and off the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = Lock()

# A stream's tables use the shuffle partition count from its first run, subject to this minimum.
_MIN_PARTITIONS = 32

ApplyBatch = Callable[[Transaction, DataFrame], None]


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum files per table in one micro-batch. A larger backlog is split
            across batches, so an interruption loses only part of the work.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query
            processes all available data and stops (``availableNow``), which suits scheduled runs.
    """

    files_per_batch: int = 1000
    interval: str | None = None


CATCH_UP = TriggerOptions()


class StreamRun:
    """A single run of a stream, with its tables and checkpoint under ``<output_dir>/<name>``."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        trigger_options: TriggerOptions,
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._pace = trigger_options
        self._store = VersionedStore(
            spark, f"{output_folder(spark, output_dir)}/{name}"
        )

    def stream(self, table: Table) -> DataFrame:
        return stream_table(
            self._spark, self._input_dir, table, self._pace.files_per_batch
        )

    def start_from(self, initialize: Callable[..., None], *tables: Table) -> None:
        """Bootstrap an empty store by calling ``initialize(txn, *input_dfs)`` and committing."""
        snapshot = self._store.latest()
        if snapshot.number == 0:
            with self._draft(snapshot, "opening") as txn:
                initialize(txn, *read_tables(self._spark, self._input_dir, *tables))
            txn.commit()

    def follow(
        self, stream_df: DataFrame, apply_batch: ApplyBatch, output_mode: str = "append"
    ) -> Snapshot:
        """Run the query until it terminates, committing ``apply_batch``'s writes for each batch.

        If ``stream_df`` is stateful, ``apply_batch`` must evaluate each batch exactly once.
        """
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # The query copies the session config on start, so the overrides can be reverted afterwards.
        with _START_LOCK, set_for_block(self._spark, _STATE_STORE_CONF):
            query = (
                stream_df.writeStream.outputMode(output_mode)
                .option("checkpointLocation", f"{self._store.folder}/checkpoint")
                .foreachBatch(
                    lambda batch_df, batch_id: self._commit(
                        batch_df, batch_id, apply_batch
                    )
                )
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self._store.latest()

    @contextmanager
    def _draft(self, snapshot: Snapshot, label: str) -> Iterator[Transaction]:
        num_partitions = max(shuffle_partitions(self._spark), _MIN_PARTITIONS)
        with snapshot.draft(label) as txn:
            txn.notes["partitions"] = snapshot.notes.get("partitions", num_partitions)
            yield txn

    def _commit(
        self, batch_df: DataFrame, batch_id: int, apply_batch: ApplyBatch
    ) -> None:
        snapshot = self._store.latest()
        last_batch_id = snapshot.notes.get("batch", -1)
        if batch_id == last_batch_id + 1:
            with self._draft(snapshot, f"batch-{batch_id}") as txn:
                txn.notes["batch"] = batch_id
                apply_batch(txn, batch_df)
            txn.commit()
            log.info(
                "batch %d is version %d of %s", batch_id, txn.number, self._store.folder
            )
        elif batch_id == last_batch_id:
            # Interrupted between our commit and Spark's. Replay only to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint in {self._store.folder} is at batch {batch_id}, its tables at {last_batch_id}"
            )
