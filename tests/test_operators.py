"""Tests for the generic operators against hand-computed and brute-force results."""

from itertools import accumulate, pairwise
from random import Random
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.comparing import rows
from trueup.operators import joins
from trueup.operators.joins import (
    semi_join,
    anti_join,
    lookup_join,
    outer_lookup_join,
    with_match_flag,
)
from trueup.operators.medians import with_median_and_mad
from trueup.operators.ordered import with_lag, with_running_total
from trueup.operators.reconcile import roll_up, outer_join_sides
from trueup.operators.spans import extend_spans, merge_spans
from trueup.operators.totals import get_latest_by_key, replicate_rows, sum_by_key


@pytest.fixture
def frame(spark):
    def create_df(columns, *records):
        column_names = columns.split()
        table = pa.Table.from_pylist(
            [dict(zip(column_names, row, strict=True)) for row in records]
        )
        return spark.createDataFrame(table)

    return create_df


@pytest.fixture(scope="module")
def events():
    """Return (key, position, value) rows sorted by position. About half have the hot key 0."""
    rng = Random(5)
    return [
        (rng.choice([0, rng.randrange(40)]), position, rng.randrange(-50, 50))
        for position in sorted(rng.sample(range(-(2**61), 2**61), 1500))
    ]


def filter_by_key(events, key):
    return [
        (position, value) for event_key, position, value in events if event_key == key
    ]


def test_sum_by_key_returns_null_when_source_has_no_values(frame):
    source_dfs = frame("k a", (1, 2), (1, 3), (2, None)), frame("k b", (1, 7), (3, 1))
    assert rows(sum_by_key(["k"], *source_dfs)) == [
        (1, 5, 7),
        (2, None, None),
        (3, None, 1),
    ]


def test_get_latest_by_key_preserves_nulls(frame):
    versions_df = frame(
        "k n v", (1, 1, "old"), (1, 2, None), (1, 2, None), (2, 0, "only")
    )
    assert rows(get_latest_by_key(versions_df, ["k"], "n")) == [
        (1, 2, None),
        (2, 0, "only"),
    ]


def test_lookup_join_preserves_duplicates_and_matches_null_keys(frame):
    left_df = frame("k", (1,), (1,), (2,), (None,))
    lookup_df = frame("k v", (1, "a"), (None, "b"))
    assert rows(lookup_join(left_df, lookup_df, ["k"])) == [
        (None, "b"),
        (1, "a"),
        (1, "a"),
        (2, None),
    ]


def test_existence_joins_do_not_fan_out(frame):
    left_df = frame("k", (1,), (1,), (2,))
    right_df = frame("k", (1,), (1,), (3,))
    assert rows(semi_join(left_df, right_df, ["k"])) == [(1,), (1,)]
    assert rows(anti_join(left_df, right_df, ["k"])) == [(2,)]
    assert rows(with_match_flag(left_df, right_df, ["k"], "found")) == [
        (1, True),
        (1, True),
        (2, False),
    ]


def test_outer_lookup_join_matches_full_outer_join(frame):
    left_df = frame("k a", (1, 1), (1, 2), (2, 3))
    lookup_df = frame("k new", (1, False), (3, True))
    joined_df = outer_lookup_join(left_df, lookup_df, ["k"], unmatched=F.col("new"))
    assert rows(joined_df) == rows(left_df.join(lookup_df, "k", "full"))


def test_outer_join_sides_distinguishes_missing_row_from_null_measure(frame):
    stored_df = frame("k m", (1, None), (2, 5))
    live_df = frame("k m", (1, 4), (3, None))
    joined_df = outer_join_sides(["k"], ["m"], stored=stored_df, live=live_df)
    assert rows(joined_df, "k", "stored_m", "live_m", "has_stored", "has_live") == [
        (1, None, 4, True, True),
        (2, 5, None, True, False),
        (3, None, None, False, True),
    ]


def test_roll_up_updates_only_parents_with_children(frame):
    parents_df = frame("k m", (1, 9), (1, 8), (2, 9), (3, 9))
    children_df = frame("k m", (1, 2), (1, 3), (2, None), (4, 1))
    assert rows(
        roll_up(parents_df, children_df, "k", ["m"]), "k", "m", "has_children"
    ) == [
        (1, 5, True),
        (1, 5, True),
        (2, None, True),
        (3, 9, False),
    ]


def test_lag_crosses_block_boundaries(frame, events):
    initial_values = {0: 1000, 1: 2000, 99: 3000}
    expected = [
        (key, position, previous)
        for key in range(40)
        for (_, previous), (position, _) in pairwise(
            [(0, initial_values.get(key)), *filter_by_key(events, key)]
        )
    ]
    result_df = with_lag(
        frame("k at v", *events),
        ["k"],
        "at",
        "v",
        opening=frame("k v", *initial_values.items()),
    )
    assert rows(result_df, "k", "at", "previous") == expected


@pytest.mark.parametrize("null_key", [0, 1], ids=["crowded", "rare"])
def test_lag_handles_null_keys_and_values(frame, null_key):
    keys = [position // 6 if position % 2 else 0 for position in range(3000)]
    events = [
        (None if key == null_key else key, position, position % 7 or None)
        for position, key in enumerate(keys)
    ]
    initial_values = {None: 1000, 2: None, 3: 2000}
    last_by_key, expected = dict(initial_values), []
    for key, position, value in events:
        expected.append((position, last_by_key.get(key)))
        last_by_key[key] = value
    result_df = with_lag(
        frame("k at v", *events),
        ["k"],
        "at",
        "v",
        opening=frame("k v", *initial_values.items()),
    )
    assert rows(result_df, "at", "previous") == expected


def test_running_total_crosses_block_boundaries(frame, events):
    initial_totals = {key: 100 * key + 1 for key in range(30)}
    expected = []
    for key, initial_total in initial_totals.items():
        positions, values = zip(*filter_by_key(events, key), strict=True)
        totals = zip(positions, accumulate(values), strict=True)
        expected += [
            (key, position, initial_total + total) for position, total in totals
        ]
    initial_df = frame("k running_total", *initial_totals.items())
    result_df = with_running_total(
        frame("k at v", *events), ["k"], "at", "v", opening=initial_df
    )
    assert rows(result_df, "k", "at", "running_total") == expected


@pytest.mark.parametrize("small_group", [1, 10**6], ids=["split", "whole"])
def test_median_and_mad_are_exact_for_split_and_unsplit_groups(
    frame, monkeypatch, small_group
):
    monkeypatch.setattr("trueup.operators.medians.SMALL_GROUP", small_group)
    rng = Random(7)
    groups = {
        0: [rng.randrange(10**9) for _ in range(30_000)],
        1: [rng.choice([0, 0, 5]) for _ in range(9_001)],
        2: [1, 2, 4, 10],
        3: [7],
    }
    expected = []
    for key, values in groups.items():
        group_median = median(values)
        expected.append(
            (
                key,
                len(values),
                group_median,
                median(abs(value - group_median) for value in values),
            )
        )
    points_df = frame(
        "k v", *((key, value) for key, values in groups.items() for value in values)
    )
    stats_df = with_median_and_mad(points_df, ["k"], "v")
    counts_df = stats_df.groupBy("k", "group_size", "median", "spread").count()
    assert rows(counts_df) == [(*group, group[1]) for group in expected]


def test_merge_spans_merges_only_within_max_gap(frame):
    spans_df = frame(
        "k first last n", (1, -25, 30, 1), (1, 0, 0, 1), (1, 40, 40, 1), (1, 51, 51, 1)
    )
    merged_df = merge_spans(spans_df, ["k"], 10, F.sum("n").alias("n"))
    assert rows(merged_df) == [(1, -25, 40, 3), (1, 51, 51, 1)]


def test_extend_spans_replaces_only_adjacent_spans(frame):
    existing_df = frame(
        "k first last", (1, 0, 5), (1, 25, 30), (1, 90, 95), (2, 10, 20)
    )
    replaced_df, merged_df = extend_spans(
        existing_df, frame("k first last", (1, 15, 15)), ["k"], 10
    )
    assert rows(replaced_df) == [(1, 0, 5), (1, 25, 30)]
    assert rows(merged_df) == [(1, 0, 30)]


@pytest.mark.parametrize(("words", "most_extra"), [(2**20, 10), (4, 100_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_extra
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    numbers_df = spark.range(100_000).select(F.nullif("id", F.lit(0)).alias("k"))
    keys_df = numbers_df.filter("k IS NULL OR k % 100 = 0")
    filtered_df = joins.bloom_prefilter(numbers_df, keys_df, ["k"])
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() <= 1000 + most_extra


def test_replicate_rows_produces_exact_counts(spark):
    counts_df = spark.sql("SELECT explode(array(1L, 10000L, 10001L, 25000L)) AS n")
    assert rows(replicate_rows(counts_df, "n").groupBy("n").count()) == [
        (n, n) for (n,) in rows(counts_df)
    ]


@pytest.mark.parametrize("capacity", [0, 1000])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_lookup_join_matches_lookup_join(spark, monkeypatch, capacity, how):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 4)
    monkeypatch.setattr(joins, "_FILTER_KEYS", capacity)
    numbers_df = spark.range(1000).select(F.nullif("id", F.lit(0)).alias("k"))
    lookup_df = numbers_df.filter("k IS NULL OR k % 20 = 0").withColumn("v", F.lit(1))
    expected = rows(lookup_join(numbers_df, lookup_df, ["k"], how))
    assert rows(joins.sparse_lookup_join(numbers_df, lookup_df, ["k"], how)) == expected


def test_sparse_lookup_join_can_prefilter_on_subset_of_join_keys(spark):
    numbers_df = spark.range(1000).selectExpr("nullif(id div 100, 0) AS hundred", "id")
    lookup_df = numbers_df.filter("id < 300 AND id % 2 = 0").withColumn("v", F.lit(1))
    result_df = joins.sparse_lookup_join(
        numbers_df, lookup_df, ["hundred", "id"], filter_keys=["hundred"]
    )
    assert rows(result_df) == rows(
        lookup_join(numbers_df, lookup_df, ["hundred", "id"])
    )
