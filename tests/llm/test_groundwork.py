"""Tests for the helpers shared by several operators."""

from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.support.comparing import rows
from trueup.llm.components import find_connected_components
from trueup.llm.frames import with_global_row_number, sample_by_hash
from trueup.llm.tasks import map_groups
from trueup.llm.texts import Texts
from trueup.session import set_for_block
from trueup.sources.scratch import scratch_space


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaab\0é \t\n\r\x1c\xa0", max_size=80), max_size=5))
def test_word_hashes_match_iff_words_match(batch):
    texts = Texts(pa.array(["skipped", *batch], pa.string())[1:])
    spans = texts.words()
    expected = [
        (n, word) for n, text in enumerate(batch) for word in brute_force.words(text)
    ]
    actual = [
        bytes(texts.data[a:b]).decode()
        for a, b in zip(spans.starts, spans.ends, strict=True)
    ]
    hashes = texts.hashes(spans).tolist()
    assert list(zip(spans.owners, actual, strict=True)) == expected
    assert len({*actual}) == len({*hashes}) == len({*zip(actual, hashes, strict=True)})


def test_hash_sampling_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        sample_by_hash(spark.range(5000, numPartitions=n), "id", 70) for n in (1, 9)
    )
    assert rows(single_partition_df) == rows(multi_partition_df)
    assert (
        single_partition_df.count(),
        sample_by_hash(spark.range(5), "id", 70).count(),
    ) == (70, 5)


def test_row_numbers_are_contiguous_across_partitions(spark):
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with set_for_block(spark, conf), scratch_space(spark) as scratch:
        numbered_df = with_global_row_number(
            spark.range(1000).selectExpr("-id AS k"), ["k"], "place", scratch
        )
        assert len(numbered_df.inputFiles()) > 1
        assert rows(numbered_df) == [(i - 999, i) for i in range(1000)]


def test_groups_are_not_split_across_arrow_batches(spark):
    def count_by_key(batch):
        return batch.group_by("k").aggregate([([], "count_all")])

    keys_df = spark.range(400).selectExpr("floor(sqrt(id)) AS k")
    with set_for_block(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows(map_groups(keys_df, "k", count_by_key, "k long, count_all long"))
    assert actual == [(k, 2 * k + 1) for k in range(20)]


def test_connected_components_on_path_star_and_random_graphs(spark, table):
    rng = Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((1500, n) for n in range(1000, 1400)),
    ]
    edges += [rng.sample(range(2000, 2300), 2) for _ in range(150)]
    component_ids = brute_force.connected_components(
        {n for edge in edges for n in edge}, edges
    )
    with scratch_space(spark) as scratch:
        components_df = find_connected_components(
            table([(max(x), min(x)) for x in edges], "high long, low long"), scratch
        )
        assert rows(components_df) == sorted(
            (n, root) for n, root in component_ids.items() if n != root
        )
