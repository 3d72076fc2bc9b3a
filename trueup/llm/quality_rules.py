"""Unsupervised quality filtering that rejects outliers within each language and source.

Two fixed rules reject short and highly repetitive texts. The statistics of the remaining texts are
transformed to be roughly normal and compared with a robust estimate of their group's centre and
covariance. A symbol-heavy text can therefore pass in a code source but fail in a prose source.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.llm.covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_distance,
)
from trueup.llm.frames import workspace
from trueup.llm.tasks import make_batch_udf, encode_utf8
from trueup.llm.texts import Spans, Texts, mix64, window_hashes
from trueup.operators.joins import lookup_join
from trueup.sources.scratch import keep

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_IS_SYMBOL = np.array([chr(byte) in "#*$%&|<>" for byte in range(256)])
_REPEAT_WIDTH = 3

# SQL expression and minimum standard deviation for each feature. Most texts have no symbols or
# duplicate lines, so the floor prevents a single occurrence from making a text an outlier.
_FEATURE_SPECS = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "line_length": ("ln(n_words / n_lines)", 0.8),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.15),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the ``COUNT_COLUMNS`` for each full ``text``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only lines
    containing a word are counted; ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram repeated within the text. Lines and words
    are compared by 64-bit hash. ``n_capitals`` counts A to Z. All counts are 0 for null text.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = make_batch_udf(docs.sparkSession, _compute_counts, schema)(
        encode_utf8("text")
    )
    return docs.select("doc_id", "lang", "source", F.inline(F.array(counts)))


def evaluate_quality(
    docs: DataFrame,
    *,
    support: float = 0.75,
    false_alarms: float = 1e-6,
    min_group: int = 30,
) -> DataFrame:
    """Return ``compute_text_statistics`` output plus ``base_failed``, ``distance`` and ``kept``.

    Estimates use all texts that pass the fixed rules, including duplicate rows. A null language
    or source is treated as a regular value. Texts that fail the fixed rules have a null distance.

    Args:
        support: The fraction of each group assumed to be inliers.
        false_alarms: The false positive rate for normally distributed feature vectors.
        min_group: Minimum texts per group. Smaller sources fall back to their language, and smaller
            languages to the whole corpus. If the corpus is also smaller, only fixed rules apply.
    """
    n_words = F.col("n_words")
    std_floors = {name: floor for name, (_, floor) in _FEATURE_SPECS.items()}
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    features = {
        name: F.when(~base_failed, F.expr(formula))
        for name, (formula, _) in _FEATURE_SPECS.items()
    }
    with workspace(docs.sparkSession) as scratch:
        stats = keep(compute_text_statistics(docs)).withColumns(
            {"base_failed": base_failed, **features}
        )
        pooled = stats.filter(~base_failed).select(
            F.explode(F.array(*_group_keys())).alias("group"), *features
        )
        estimates = fit_robust_covariance(
            pooled, std_floors, support, min_group, scratch
        )
        source_estimates = keep(
            _select_finest_estimates(
                stats.select("lang", "source").distinct(), estimates
            )
        )
    max_distance = chi_squared_quantile(1 - false_alarms, len(features)) ** 0.5
    return (
        lookup_join(stats, source_estimates, ["lang", "source"])
        .withColumn("distance", F.sqrt(squared_distance(list(features))))
        .withColumn("kept", ~base_failed & (F.zeroifnull("distance") <= max_distance))
        .drop(*features, "centre", "whitening")
    )


def _group_keys() -> list[Column]:
    """Return a row's group keys, finest first: language and source, language, whole corpus."""
    keys = [F.col("lang").cast("string"), F.col("source").cast("string")]
    return [F.to_json(F.array(*keys)), F.to_json(F.array(keys[0])), F.lit("[]")]


def _select_finest_estimates(sources: DataFrame, estimates: DataFrame) -> DataFrame:
    candidates = sources.select(
        "*", F.posexplode(F.array(*_group_keys())).alias("level", "group")
    )
    return (
        lookup_join(candidates, estimates, ["group"], "inner")
        .groupBy("lang", "source")
        .agg(*(F.min_by(name, "level").alias(name) for name in ("centre", "whitening")))
    )


def _compute_counts(batch: pa.Array) -> pa.Array:
    texts = Texts(batch)
    words = texts.words()
    n_lines, n_distinct_lines = _count_lines(texts, words)
    is_continuation_byte = texts.data >> 6 == 2
    columns = (
        texts.count_owners(words.owners),
        np.diff(texts.offsets)
        - texts.count_bytes(texts.is_blank() | is_continuation_byte),
        texts.count_bytes(_IS_SYMBOL[texts.data]),
        n_lines - n_distinct_lines,
        _count_repeated_words(texts, words),
        n_lines,
        texts.count_bytes(texts.data - np.uint8(ord("A")) < 26),
    )
    return pa.StructArray.from_arrays(columns, COUNT_COLUMNS)


def _count_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = texts.lines()
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    text_indices = lines.owners[has_word]
    _, first_indices = np.unique(
        texts.hashes(lines)[has_word] + mix64(text_indices), return_index=True
    )
    return texts.count_owners(text_indices), texts.count_owners(
        text_indices[first_indices]
    )


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    ngram_hashes, positions = window_hashes(
        texts.hashes(words), words.owners, _REPEAT_WIDTH
    )
    ngram_hashes += mix64(words.owners[positions])
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = positions[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    is_repeated = np.zeros(len(words.owners), bool)
    for offset in range(_REPEAT_WIDTH):
        is_repeated[repeat_starts + offset] = True
    return texts.count_owners(words.owners[is_repeated])
