"""Tests for the versioned store and its atomic multi-table commits."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.comparing import rows
from trueup.sources.files import HadoopFiles
from trueup.sources.parts import BucketedTable, PartitionOverwrite
from trueup.sources.store import CommitConflictError, VersionedStore
from trueup.streaming.tables import upsert


@pytest.fixture
def store(spark, output_dir):
    return VersionedStore(spark, output_dir)


@pytest.fixture
def pairs(spark):
    """Return a factory for key-value DataFrames with the given keys and a constant value."""

    def build(keys, value):
        key_col = F.explode(F.lit(list(keys)).cast("array<bigint>")).alias("k")
        return spark.range(1, numPartitions=1).select(
            key_col, F.lit(value).cast("bigint").alias("v")
        )

    return build


def commit(store, **tables):
    with store.latest().draft("test") as txn:
        txn.write(**tables)
    return txn.commit()


def test_writes_are_not_visible_until_commit(spark, store, pairs):
    commit(store, a=pairs([1], 1))
    with store.latest().draft("second") as txn:
        txn.write(a=pairs([1], 2), b=pairs([2], 2))
    reader = VersionedStore(spark, store.folder)
    assert rows(txn.read("a")) == [(1, 2)]
    assert rows(reader.latest().read("a")) == [(1, 1)]
    assert "b" not in reader.latest()

    txn.commit()
    assert rows(reader.latest().read("a")) == [(1, 2)]
    assert rows(reader.version(1).read("a")) == [(1, 1)]


def test_unmodified_tables_carry_over_to_next_version(store, pairs):
    commit(store, a=pairs([1], 1))
    version = commit(store, a=None, b=pairs([2], 2))
    assert version.written == ["b"]
    assert rows(version.read("a")) == [(1, 1)]
    assert [entry.number for entry in store.history(5)] == [2, 1]


def test_failed_table_write_aborts_transaction(store, pairs):
    with pytest.raises(PySparkException):
        commit(store, a=pairs([1], 1), b=pairs([1], 0).select(F.expr("k / v AS ratio")))
    with pytest.raises(LookupError, match="no table a"):
        store.latest().read("a")


def test_second_commit_from_same_base_version_raises_conflict(store, pairs):
    with store.latest().draft("slow") as slow_txn:
        slow_txn.write(a=pairs([1], 1))
    commit(store, a=pairs([1], 2))
    with pytest.raises(CommitConflictError):
        slow_txn.commit()
    assert store.labelled("slow") is None
    assert store.labelled("test").number == 1
    assert rows(store.latest().read("a")) == [(1, 2)]


def test_create_once_returns_false_if_directory_is_created_concurrently(
    spark, tmp_path
):
    fs = HadoopFiles(spark, str(tmp_path))
    target_dir = str(tmp_path / "target")

    def write_with_conflict(staging_dir):
        fs.write_text(f"{staging_dir}/owner", "loser")
        assert fs.create_once(
            target_dir, lambda other_dir: fs.write_text(f"{other_dir}/owner", "winner")
        )

    assert not fs.create_once(target_dir, write_with_conflict)
    assert fs.names(target_dir) == ["owner"]
    assert fs.read_text(f"{target_dir}/owner") == "winner"


def partition():
    return F.zeroifnull(F.col("k") % 7)


def commit_upsert(store, upserts_df, deletes_df):
    with store.latest().draft("test") as txn:
        txn.write(t=upsert(txn, "t", partition(), upserts_df, ["k"], deletes_df))
    return txn.commit()


def test_upsert_updates_inserts_and_deletes_by_key(store, pairs):
    commit(store, t=PartitionOverwrite(pairs([1, 1, 2, 3, 4, None], 0), partition()))
    version = commit_upsert(store, pairs([1, 3, 5, 5, None], 9), pairs([2, 3, 8], 0))
    assert rows(version.read("t")) == [
        (None, 9),
        (1, 9),
        (3, 9),
        (4, 0),
        (5, 9),
        (5, 9),
    ]
    assert rows(version.read("t", [2, 3, 4])) == [(3, 9), (4, 0)]


def test_upsert_rewrites_only_affected_partitions(store, pairs):
    rng, expected = Random(1), dict.fromkeys(range(30), 0)
    dirs_before = (
        commit(store, t=PartitionOverwrite(pairs(expected, 0), partition()))
        .layouts["t"]
        .folders
    )
    for step in range(4):
        upsert_keys, delete_keys = rng.sample(range(40), 3), rng.sample(range(40), 2)
        version = commit_upsert(store, pairs(upsert_keys, -step), pairs(delete_keys, 0))
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        }
        expected |= dict.fromkeys(upsert_keys, -step)
        dirs_after = version.layouts["t"].folders
        rewritten_partitions = {
            int(partition_id)
            for partition_id, _ in dirs_after.items() ^ dirs_before.items()
        }
        assert rewritten_partitions == {key % 7 for key in upsert_keys + delete_keys}
        dirs_before = dirs_after
    assert rows(version.read("t")) == sorted(expected.items())


def test_table_keeps_columns_when_all_partitions_are_emptied(store, pairs):
    commit(store, t=PartitionOverwrite(pairs([1], 0), partition()))
    empty_df = commit_upsert(store, pairs([], 0), pairs([1], 0)).read("t")
    assert (empty_df.columns, rows(empty_df)) == (["k", "v"], [])


def test_bucketed_table_leaves_no_catalog_entry(spark, store, pairs):
    version = commit(store, t=BucketedTable(pairs([1, 2, None], 0), "k", 4))
    assert rows(version.read("t")) == [(None, 0), (1, 0), (2, 0)]
    assert spark.catalog.listTables() == []


def test_unused_folders_excludes_recent_versions_and_open_transactions(store, pairs):
    with store.latest().draft("abandoned") as abandoned_txn:
        abandoned_txn.write(lost=pairs([1], 0))
    commit(store, a=pairs([1], 1), carried=pairs([1], 1))
    commit(store, a=pairs([1], 2))
    commit(store, a=pairs([1], 3))
    with store.latest().draft("running") as open_txn:
        open_txn.write(a=pairs([1], 4))
    unused_dirs = [Path(path) for path in store.unused_folders(kept_versions=2)]
    assert [path.name.rpartition("-")[0] for path in unused_dirs] == ["1-a", "1-lost"]
    assert all(path.exists() for path in unused_dirs)
