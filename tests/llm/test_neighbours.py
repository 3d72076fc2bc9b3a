"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.made_up import with_conflicting_columns
from tests.support.comparing import rows
from trueup.llm.neighbours import build_index, recall, search
from trueup.llm.queries import nearest_neighbours
from trueup.llm.vantage_tree import TreeSearch, VantageTree

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(n_vectors, dim, norm_sigma=0.0):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, dim))[rng.integers(30, size=n_vectors)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors * rng.lognormal(0, norm_sigma, (n_vectors, 1))


def test_factor_one_is_exact_with_ties_duplicates_and_varying_norms(table):
    vectors = dict(
        enumerate((4 * make_clustered_vectors(1500, 5, 0.5)).round().tolist())
    )
    vectors |= dict.fromkeys(range(0, 1500, 3), [9.0, 0.0, 1.0, 0.0, 0.0])
    vectors = {vec_id: vector for vec_id, vector in vectors.items() if any(vector)}
    vectors_df = table(vectors.items(), SCHEMA)
    index = build_index(vectors_df, shard_rows=600)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = search(index, queries_df, 20, factor=1, block_rows=30)
    assert rows(exact_df) == brute_force.nearest(
        vectors, [n for n in vectors if n % 20 == 0], 20
    )
    assert 0.5 < recall(search(index, queries_df, 20, factor=100), exact_df) < 1


@pytest.mark.parametrize(
    ("width", "spread_of_lengths"), [(4, 0), (16, 0), (16, 0.7), (64, 0.2)]
)
def test_default_factor_reduces_comparisons_with_high_recall(width, spread_of_lengths):
    vectors = make_clustered_vectors(8000, width, spread_of_lengths)
    tree = VantageTree.build(np.arange(len(vectors)), vectors)
    queries = make_clustered_vectors(200, width)
    top_k = np.argsort(-queries @ vectors.T)[:, :20]
    expected = {
        (query, row) for query, neighbours in enumerate(top_k) for row in neighbours
    }
    exact, approximate = (
        {*zip(*tree.nearest(queries, 20, n)[:2], strict=True)} for n in (1, 2)
    )
    assert exact == expected
    assert len(approximate & expected) >= 0.9 * len(expected)
    tree_searches = [TreeSearch(tree, queries, 20, factor) for factor in (1, 2)]
    for tree_search in tree_searches:
        tree_search.run()
    assert (
        tree_searches[1].compared
        < tree_searches[0].compared
        <= len(queries) * len(vectors)
    )


def test_skips_invalid_vectors_and_zero_pads_short_vectors(table):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    valid = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 1.0, 5.0]),
        (None, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        table([*valid, *enumerate(invalid, 10)], SCHEMA), "shard block score"
    )
    assert rows(search(build_index(vectors_df), vectors_df, 20)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, -3.0),
    ]


@pytest.mark.parametrize("records", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(table, records):
    vectors_df = table(records, SCHEMA)
    assert rows(search(build_index(vectors_df), vectors_df, 20)) == []


def test_recall_on_sample_data(spark, sample_dir, sample):
    vectors = sample("embeddings", "embedding")
    expected = brute_force.nearest(vectors, [n for n in vectors if n % 20 == 0], 20)
    actual = rows(nearest_neighbours(spark, sample_dir), "query_id", "vec_id", "score")
    assert len(actual) == len(expected)
    assert len(
        {*actual} & {(query, *rest) for query, _, *rest in expected}
    ) >= 0.9 * len(expected)
