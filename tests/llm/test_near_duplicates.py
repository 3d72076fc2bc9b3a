"""Tests for near-duplicate grouping against a brute-force reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.comparing import rows
from trueup.llm.near_duplicates import near_duplicate_groups, remove_near_duplicates
from trueup.llm.queries import near_duplicates
from trueup.llm.shingles import SimilarityConfig


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for word in words(rng, n_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def make_adversarial_texts():
    """Build near-threshold variants, a chain of small edits, templated texts and duplicates."""
    rng = Random(1)
    original = words(rng, 70)
    template = words(rng, 60)
    chain = [words(rng, 90)]
    while len(chain) < 40:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 1, 2, 3])) for _ in range(150)
    ]
    texts += [template + words(rng, rng.randint(4, 16)) for _ in range(90)]
    texts += chain + [words(rng, 30)] * 100
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    ("width", "percent", "block_weight"), [(3, 85, 6000), (5, 80, 250_000)]
)
def test_matches_brute_force_on_adversarial_texts(
    documents, width, percent, block_weight
):
    texts = make_adversarial_texts()
    groups_df = near_duplicate_groups(
        documents(texts), SimilarityConfig(width, percent), block_weight
    )
    assert rows(groups_df) == brute_force.near_duplicate_groups(
        dict(enumerate(texts)), width, percent
    )


def test_handles_edge_case_texts_and_threshold_boundary(documents):
    base_words = words(Random(1), 102)
    long_text = generate_text(2, 200_000)
    other_words = words(Random(2), 102)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        "a a a a",
        "a a a",
        "a a",
    ]
    texts += [
        " ".join(part)
        for part in (base_words, base_words[:87], other_words, other_words[:86])
    ]
    texts += [
        long_text,
        f"{generate_text(3, 9000)} {long_text}",
        long_text[: len(long_text) // 2],
    ]
    docs = with_conflicting_columns(
        documents(texts), "digest bands kept pivot component_id"
    )
    actual = rows(near_duplicate_groups(docs, SimilarityConfig(3, 85)))
    assert actual == brute_force.near_duplicate_groups(dict(enumerate(texts)), 3, 85)
    assert [is_kept for *_, is_kept in actual[-7:]] == [
        True,
        False,
        True,
        True,
        True,
        False,
        True,
    ]


def test_keeps_one_row_per_duplicate_group(documents):
    text = generate_text(1, 100)
    expected = [(None, text), (None, text), (2, text), (4, None), (5, None)]
    docs = with_conflicting_columns(
        documents([*expected, (2, text), (3, f"{text} more")]), "kept"
    )
    assert rows(remove_near_duplicates(docs), "doc_id", "text", "kept") == [
        (*row, "other") for row in expected
    ]
    assert rows(near_duplicate_groups(documents([]))) == []


def test_min_max_hash_is_unbiased_and_reduces_variance():
    rng = Random(1)
    config = SimilarityConfig(shingle_words=1)
    word_lists = [
        [f"{word}{n}" for n, word in enumerate(words(rng, 4))] for _ in range(4000)
    ]
    left, right = (
        config.signatures(
            config.sets(pa.array(" ".join(tokens[span]) for tokens in word_lists))
        )
        for span in (slice(0, 3), slice(1, 4))
    )
    min_matches, max_matches = np.split(left == right, 2, axis=1)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.005
    )
    assert (left == right).mean(axis=1).var() < 0.8 * 0.25 / left.shape[1]


def test_sets_at_threshold_share_an_lsh_band():
    rng = Random(1)
    config = SimilarityConfig(shingle_words=1)
    word_lists = [
        [f"{word}{n}" for n, word in enumerate(words(rng, 50))] for _ in range(5000)
    ]
    left, right = (
        config.band_keys(
            config.sets(pa.array(" ".join(tokens[span]) for tokens in word_lists))
        )
        for span in (slice(0, 45), slice(5, 50))
    )
    assert (left == right).any(axis=1).all()
    assert (left == right).mean() == pytest.approx(0.8**config.band_rows, abs=0.005)


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample):
    expected = brute_force.near_duplicate_groups(sample("documents", "text"), 3, 85)
    assert rows(near_duplicates(spark, sample_dir)) == expected
