"""An incremental, LSM-style suffix array index over a corpus that grows in batches.

Each new batch gets its own suffix array, which is merge-joined against every existing level. Two
levels with the same number of batches are compacted into one. Level sizes therefore follow the
binary representation of the batch count, and each suffix is rewritten O(log n) times.

An array holds the suffixes that start at anchors, sorted by prefix (``head``). It is stored as a
Parquet table bucketed by prefix, so joins and compactions read the levels in order without a
shuffle. It has one row per prefix, however many suffixes share it. A suffix whose prefix is not
unique is a *match*, and is recorded under the batch in which it was detected::

    <folder>/batches/<number>/array, matches
    <folder>/levels/<first batch>-<last batch>/array

Each directory is written atomically and is immutable, so indexing can be interrupted at any point.
Nothing is deleted automatically; callers may remove arrays already compacted into a larger level.
"""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from trueup.llm.frames import workspace
from trueup.llm.suffixes import Windows
from trueup.llm.tasks import map_batches, encode_utf8
from trueup.operators.joins import semi_join, bloom_prefilter
from trueup.operators.totals import union_all
from trueup.session import set_for_block, shuffle_partitions
from trueup.sources.buckets import read_bucketed, write_bucketed
from trueup.sources.files import HadoopFiles
from trueup.sources.schemas import INT, LONG, Table, struct

_PREFIX_KEY = ["head"]
_POSITION_FIELDS = {"doc_id": LONG, "start": INT, "anchor": INT, "end": INT}
SUFFIXES = Table("suffixes", struct(head=BinaryType(), **_POSITION_FIELDS))

# Without this, Spark re-sorts already sorted buckets before a sort-merge join.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SuffixIndex:
    """A suffix index stored in ``folder``, created if it does not exist.

    Args:
        min_bytes: Minimum repeat length. Must match the value the index was created with.
        buckets: Buckets per array for a new index. Defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int,
        buckets: int | None = None,
    ):
        self.windows = Windows(min_bytes)
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = HadoopFiles(spark, folder)
        buckets = buckets or shuffle_partitions(spark)
        settings = self._settled({"min_bytes": min_bytes, "buckets": buckets})
        if settings["min_bytes"] != min_bytes:
            raise ValueError(
                f"the index in {folder} is for {settings['min_bytes']} bytes"
            )
        self._buckets = settings["buckets"]

    def batches(self) -> int:
        return len(self._files.names(f"{self._folder}/batches"))

    def suffixes(self, docs: DataFrame) -> DataFrame:
        """Return the ``SUFFIXES`` of ``docs``. Repeats found within a text have a null ``head``."""
        windows = self.windows
        types = (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
        row_type = pa.struct(zip(SUFFIXES.columns, types, strict=True))

        def extract_suffixes(texts: pa.Table) -> pa.Table:
            prefix_len = windows.head
            rows = [
                (
                    None if anchor is None else text[anchor : anchor + prefix_len],
                    doc_id,
                    start,
                    anchor,
                    end,
                )
                for doc_id, text in zip(*texts.to_pydict().values(), strict=True)
                for start, anchor, end in windows.pieces(text)
            ]
            return pa.Table.from_struct_array(pa.array(rows, row_type))

        texts = docs.select(
            F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
        )
        return map_batches(texts, extract_suffixes, SUFFIXES.schema.toDDL())

    def add(self, batch_id: int, suffixes: DataFrame) -> None:
        """Add the ``suffixes`` of new documents as batch ``batch_id``. No-op if the batch exists.

        ``suffixes`` is read more than once, so materialise it first.
        """
        if batch_id > self.batches():
            raise ValueError(
                f"batch {self.batches()} must come before batch {batch_id}"
            )

        def write_batch(folder: str) -> None:
            self._write_array(self._sorted(suffixes), folder)
            array = self._read_array(folder)
            levels = [
                self._level(start, size) for start, size in level_ranges(batch_id)
            ]
            hits = (
                level.join(array.hint("merge"), _PREFIX_KEY, "left_semi")
                for level in levels
            )
            shared = scratch.keep(union_all(array.filter(F.isnull("doc_id")), *hits))
            new_matches = bloom_prefilter(suffixes, shared, _PREFIX_KEY).join(
                shared, _PREFIX_KEY, "left_semi"
            )
            old_matches = shared.filter(F.isnotnull("doc_id"))
            intra_doc_matches = suffixes.filter(F.isnull("head"))
            union_all(new_matches, old_matches, intra_doc_matches).write.parquet(
                f"{folder}/matches"
            )

        with set_for_block(self._spark, _BUCKET_ORDERING_CONF), workspace(
            self._spark
        ) as scratch:
            self._files.create_once(f"{self._folder}/batches/{batch_id}", write_batch)

    def matches(self, since: int = 0) -> DataFrame:
        """Return candidate suffixes for repeats with an occurrence in batch ``since`` or later."""
        folders = [
            f"{self._folder}/batches/{batch_id}/matches"
            for batch_id in range(self.batches())
        ]
        old, new = map(self._read, (folders[:since], folders[since:]))
        return union_all(
            new, semi_join(old.filter(F.isnotnull("head")), new, _PREFIX_KEY)
        )

    def _settled(self, initial_settings: dict[str, int]) -> dict[str, int]:
        """Load the stored settings, first writing ``initial_settings`` if the index is new."""

        def write_settings(folder: str) -> None:
            self._files.write_text(f"{folder}/index.json", json.dumps(initial_settings))

        self._files.create_once(f"{self._folder}/settings", write_settings)
        return json.loads(self._files.read_text(f"{self._folder}/settings/index.json"))

    def _level(self, start: int, size: int) -> DataFrame:
        """Read the array for ``size`` batches from ``start``, merging its halves on first use."""
        if size == 1:
            return self._read_array(f"{self._folder}/batches/{start}")

        def write_level(folder: str) -> None:
            older = self._level(start, size // 2)
            newer = self._level(start + size // 2, size // 2)
            self._write_array(_merge_levels(older, newer), folder)

        folder = f"{self._folder}/levels/{start}-{start + size - 1}"
        self._files.create_once(folder, write_level)
        return self._read_array(folder)

    def _sorted(self, suffixes: DataFrame) -> DataFrame:
        """Aggregate to one row per prefix, keeping the position only if the prefix is unique."""
        is_unique = F.count("*") == 1
        return (
            suffixes.filter(F.isnotnull("head"))
            .groupBy("head")
            .agg(
                *(
                    F.when(is_unique, F.min(name)).alias(name)
                    for name in _POSITION_FIELDS
                )
            )
            .repartition(self._buckets, "head")
        )

    def _write_array(self, array: DataFrame, folder: str) -> None:
        write_bucketed(array, f"{folder}/array", "head", self._buckets)

    def _read_array(self, folder: str) -> DataFrame:
        return read_bucketed(
            self._spark, f"{folder}/array", SUFFIXES.schema, "head", self._buckets
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return SUFFIXES.empty(self._spark)
        return self._spark.read.schema(SUFFIXES.schema).parquet(*folders)


def level_ranges(num_batches: int) -> list[tuple[int, int]]:
    """Return the first batch id and the batch count of each level, oldest first."""
    sizes = [
        2**bit
        for bit in reversed(range(num_batches.bit_length()))
        if num_batches >> bit & 1
    ]
    return [(sum(sizes[:level]), size) for level, size in enumerate(sizes)]


def _merge_levels(older: DataFrame, newer: DataFrame) -> DataFrame:
    older = older.alias("older")
    newer = newer.alias("newer").hint("merge")
    same_prefix = F.col("older.head") == F.col("newer.head")
    merged = {
        name: F.coalesce(f"older.{name}", f"newer.{name}") for name in SUFFIXES.columns
    }
    positions = (
        F.when(F.isnull(same_prefix), merged[name]).alias(name)
        for name in _POSITION_FIELDS
    )
    return older.join(newer, same_prefix, "full").select(
        merged["head"].alias("head"), *positions
    )
