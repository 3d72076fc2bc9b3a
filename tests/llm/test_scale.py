"""Scalability tests for the corpus operators, covering data skew and fault tolerance.

Spark's size thresholds are lowered so that small tables get the same query plans as large ones.
"""

import re
from concurrent.futures import ThreadPoolExecutor, wait
from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.made_up import generate_text, words
from tests.support.comparing import rows
from tests.support.event_log import event_log_settings, recorded_work
from tests.support.sessions import local_session
from trueup.llm.near_duplicates import near_duplicate_groups
from trueup.llm.quotations import format_chats
from trueup.llm.shingles import SimilarityConfig
from trueup.llm.suffix_index import SuffixIndex

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.shuffle.compress": "false",
    "spark.stage.maxConsecutiveAttempts": "30",
}


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    conf = LARGE_SCALE_CONF | event_log_settings(tmp_path_factory.mktemp("events"))
    with local_session(tmp_path_factory.mktemp("shared"), conf) as session:
        yield session


def assert_balanced(metrics, min_stage_rows):
    stages = [
        task_rows
        for task_rows in metrics.shuffled_by_stage.values()
        if sum(task_rows) >= min_stage_rows
    ]
    assert max(max(task_rows) / sum(task_rows) for task_rows in stages) < 0.3
    assert not re.search("Cartesian|NestedLoop", " ".join(metrics.operators))


def test_shuffle_scales_linearly_with_near_duplicates_and_templates(spark, documents):
    rng, count = Random(1), 3000
    original = " ".join(words(rng, 30))
    template = " ".join(words(rng, 22))
    texts = [f"{original} {i}" for i in range(count)]
    texts += [" ".join([template, *words(rng, 6)]) for _ in range(count)]
    with recorded_work(spark) as metrics:
        groups_df = near_duplicate_groups(
            documents(texts).repartition(8), SimilarityConfig(3, 85), 10_000
        )
        assert groups_df.where("kept").count() == 1 + count
    assert_balanced(metrics, 10_000)
    assert metrics.rows_shuffled < 150 * len(texts)


def test_heavily_quoted_message_does_not_cause_skew(spark):
    # The chat turns are synthetic.
    messages_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "if(id = 0, 'The question', '> The question\\nAnswer ' || id) AS text",
    )
    with recorded_work(spark) as metrics:
        chats_df = format_chats(messages_df).selectExpr("inline(messages)")
        assert chats_df.where("reply_to = 0 AND position = turn / 2").count() == 14_999
    assert_balanced(metrics, 10_000)
    assert not re.search("Python|Pandas|Arrow", " ".join(metrics.operators))


def test_index_levels_are_scanned_and_merged_without_shuffle(
    spark, documents, output_dir
):
    index = SuffixIndex(spark, output_dir, 50)
    for i in range(2):
        index.add(i, index.suffixes(documents([(i, generate_text(i, 20_000))])))
    with recorded_work(spark) as metrics:
        index.add(2, index.suffixes(documents([(2, generate_text(0, 12))])))
    assert rows(index.matches(since=2).select("doc_id").distinct()) == [(0,), (2,)]
    assert metrics.rows_shuffled < 100 < 10_000 < metrics.rows_read


def test_near_duplicate_grouping_recovers_from_lost_shuffle_files(spark, documents):
    texts = [generate_text(i % 20, 30 + i // 20) for i in range(200)]
    jvm_context = spark._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    with recorded_work(spark) as metrics, ThreadPoolExecutor(1) as pool:
        future, disrupted_stages = (
            pool.submit(near_duplicate_groups, documents(texts)),
            set(),
        )
        while wait([future], timeout=0.01).not_done and len(disrupted_stages) < 20:
            new_stages = (
                set(spark.sparkContext.statusTracker().getActiveStageIds())
                - disrupted_stages
            )
            if new_stages:
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost by the test"
                )
                disrupted_stages |= new_stages
        actual = rows(future.result())
    assert max(metrics.runs_by_stage.values()) > 1
    assert actual == brute_force.near_duplicate_groups(dict(enumerate(texts)), 5, 80)
