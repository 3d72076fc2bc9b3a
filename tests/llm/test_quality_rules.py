"""Tests for quality rules: counts against brute force, estimates against known distributions."""

from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support.comparing import rows
from trueup.llm.covariance import chi_squared_quantile, fit_robust_covariance
from trueup.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality,
    compute_text_statistics,
)
from trueup.llm.queries import quality_outliers
from trueup.sources.scratch import scratch_space


def test_counts_match_brute_force(documents):
    rng = Random(1)
    texts = [
        "".join(rng.choices("aé#|    \n\r", k=rng.randrange(200))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000) + "\n" + generate_text(1, 90),
        "a a a a",
        "x\n \nx\n \nx ",
    ]
    actual = rows(
        compute_text_statistics(documents(texts)), "doc_id", *COUNT_COLUMNS[:5]
    )
    assert actual == [
        (n, *brute_force.base_counts(text)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("share", "degrees", "value"), [(0.975, 1, 5.0239), (0.999, 6, 22.4577)]
)
def test_chi_squared_quantiles(share, degrees, value):
    assert chi_squared_quantile(share, degrees) == pytest.approx(value, abs=1e-4)


def test_covariance_estimate_is_robust_to_20_percent_outliers(spark, table):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([3, 3], covariance, 4000)
    # Multivariate outliers: each coordinate is in the normal range, but the combination is not.
    outliers = rng.normal([4.5, 1.5], 0.1, (1000, 2))
    records = [("large", *row) for row in np.vstack((inliers, outliers))] + [
        ("small", 0.0, 0.0)
    ]
    vectors_df = table(records, "group string, x double, y double")
    with scratch_space(spark) as scratch:
        [estimate] = fit_robust_covariance(
            vectors_df, {"x": 0.01, "y": 0.01}, 0.75, 30, scratch
        ).collect()
    whitening = np.reshape(estimate.whitening, (2, 2))
    assert estimate.centre == pytest.approx([3, 3], abs=0.06)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, abs=0.08)


def test_detects_outliers_per_source_with_language_fallback(documents):
    def generate_code(seed):
        return generate_text(seed, 120).replace(" ", " <> ")

    records = [(n, generate_text(n, 120), None, "books") for n in range(200)]
    records += [(n, generate_code(n), None, None) for n in range(200, 240)]
    records += [
        (300, generate_code(300), None, "books"),
        (301, generate_text(301, 120), None, None),
    ]
    records += [
        (302, generate_code(302), None, "tiny"),
        *[(303, generate_text(303, 120), "rare", "tiny")] * 2,
    ]
    docs = with_conflicting_columns(documents(records), "group kept centre n_words")
    actual = rows(evaluate_quality(docs), "doc_id", "kept")
    assert actual == [(n, n not in (300, 301, 302)) for n, *_ in records]


def test_applies_only_base_rules_to_tiny_corpus(documents):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        generate_text(1, 50),
        generate_text(1, 49),
        half_repeated,
        half_repeated.replace(generate_text(2, 50), generate_text(2, 49)),
        None,
    ]
    actual = rows(
        evaluate_quality(documents(texts)), "doc_id", "base_failed", "kept", "distance"
    )
    assert actual == [(n, n not in (0, 2), n in (0, 2), None) for n in range(5)]
    assert rows(evaluate_quality(documents([]))) == []


def test_outlier_filter_agrees_with_sample_quality_labels(spark, sample_dir, sample):
    labels = sample("labels", "quality")
    actual = rows(
        quality_outliers(spark, sample_dir).filter("NOT base_failed"), "doc_id", "kept"
    )
    for label in (0, 1):
        predictions = [
            is_kept for doc_id, is_kept in actual if labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.98 * len(predictions) > 0
