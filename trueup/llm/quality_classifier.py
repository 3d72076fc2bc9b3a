"""Text quality classifier using a support vector machine on naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012). A text is represented as a set of hashed
n-grams. Each is scaled by its log-count ratio between good and bad texts, and the vector is
L2-normalised. Features are n-grams of words and of word shapes. A shape encodes a word's character
classes and whether it repeats the previous word, so it generalises to out-of-vocabulary words.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.llm.frames import sample_by_hash, workspace
from trueup.llm.tasks import make_batch_udf, encode_utf8, with_column_no_pushdown
from trueup.llm.texts import Texts, mix64, counts_to_offsets, run_starts, window_hashes

_FEATURE_BITS = 19
_NUM_FEATURES = 2**_FEATURE_BITS
_WORD_WIDTHS = (1, 2)
_SHAPE_WIDTHS = (1, 2, 3, 4)

# Character classes that define a word's shape. Non-ASCII characters do not contribute.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_BITS = np.array(
    [
        sum(
            2**bit
            for bit, char_class in enumerate(_CHAR_CLASSES)
            if chr(byte) in char_class
        )
        for byte in range(256)
    ],
    np.uint8,
)

_NUM_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and a weight per hashed feature; 4 MB regardless of training set size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute decision values from flattened ``features`` and per-text feature ``counts``."""
        text_indices = np.repeat(np.arange(len(counts)), counts)
        scaled = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, np.square(scaled), len(counts)))
        dot_products = np.bincount(
            text_indices, scaled * self.weights[features], len(counts)
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_indicators: int = 10_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    Training uses an id-hash sample of at most ``max_examples`` labelled texts and
    ``max_indicators`` n-grams in total. Labels other than 0 and 1 are ignored, duplicate rows
    count once, and conflicting labels resolve to the lower one. With no negative examples every
    text scores 1; with only negative examples every text scores 0.

    Args:
        cost: The weight of the hinge loss relative to regularisation (the SVM ``C`` parameter).
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sample = pa.Table.from_batches(batches).sort_by("draw")
            feature_sets = [
                features.values.to_numpy() for features in sample["features"]
            ]
            model = _fit_calibrated_svm(
                feature_sets, 2.0 * sample["quality"].to_numpy() - 1, cost
            )
            yield pa.record_batch({"model": [pickle.dumps(vars(model))]})

    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        F.col("quality").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    with workspace(spark) as scratch:
        sampled_labels = F.broadcast(
            sample_by_hash(valid_labels, "doc_id", max_examples)
        )
        features = make_batch_udf(spark, _extract_feature_lists, "array<int>")(
            encode_utf8("text")
        )
        examples = scratch.keep(
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select(
                F.xxhash64("doc_id").alias("draw"),
                "quality",
                features.alias("features"),
            )
            .groupBy("draw", "quality")
            .agg(F.min("features").alias("features"))
        )
        sizes = sorted(examples.select("draw", F.size("features")).collect())
        cutoff = np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_indicators, "right"
        )
        if cutoff < len(sizes):
            examples = examples.filter(F.col("draw") < sizes[cutoff].draw)
        # Train on the bounded sample in a single task and collect only the model.
        model_rows = (
            examples.coalesce(1).mapInArrow(fit_partition, "model binary").collect()
        )
    if not model_rows:
        return _fit_calibrated_svm([], np.zeros(0), cost)
    return QualityModel(**pickle.loads(model_rows[0].model))


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good quality. Needs no shuffle.

    Null and empty texts have no features, so their score depends only on the model's bias.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_logistic(model.margins(*_extract_features(texts))))

    return with_column_no_pushdown(
        docs,
        "score",
        make_batch_udf(docs.sparkSession, score_batch, "double")(encode_utf8("text")),
    )


def _extract_features(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flattened array of each text's distinct features, and the count per text."""
    texts = Texts(batch)
    words = texts.words()
    class_masks = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[texts.data], words.starts)
    texts.lower_ascii()
    hashes = texts.hashes(words)
    shapes = class_masks | np.uint8(2 ** len(_CHAR_CLASSES))
    run_start_indices = run_starts(hashes, words.owners)
    shapes[run_start_indices] = class_masks[run_start_indices]
    keys = []
    for tokens, widths in ((hashes, _WORD_WIDTHS), (mix64(shapes), _SHAPE_WIDTHS)):
        for width in widths:
            ngram_hashes, positions = window_hashes(tokens, words.owners, width)
            features = (ngram_hashes >> (64 - _FEATURE_BITS)).astype(np.int64)
            keys.append(words.owners[positions] << _FEATURE_BITS | features)
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_starts(keys)]
    return (keys & (_NUM_FEATURES - 1)).astype(np.int32), texts.count_owners(
        keys >> _FEATURE_BITS
    )


def _extract_feature_lists(batch: pa.Array) -> pa.Array:
    features, counts = _extract_features(batch)
    return pa.ListArray.from_arrays(counts_to_offsets(counts), features)


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _log_count_ratios(
    feature_sets: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Compute log-count ratios. Features in fewer than two texts get 0 to avoid overfitting."""
    neg_counts, pos_counts = counts = np.ones((2, _NUM_FEATURES))
    for features, label in zip(feature_sets, labels, strict=True):
        counts[int(label > 0), features] += 1
    ratios = np.log(pos_counts / ((labels > 0).sum() + 2)) - np.log(
        neg_counts / ((labels < 0).sum() + 2)
    )
    return np.where(pos_counts + neg_counts >= 4, ratios, 0).astype(np.float32)


def _fit_svm(
    feature_sets: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    ratios = _log_count_ratios(feature_sets, labels)
    vectors = [
        ratios[features] / (np.linalg.norm(ratios[features]) or 1)
        for features in feature_sets
    ]
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals = np.zeros(len(feature_sets))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(feature_sets)):
            gradient = (
                labels[row] * (weights[feature_sets[row]] @ vectors[row] + bias) - 1
            )
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
            if dual != duals[row]:
                step = float((dual - duals[row]) * labels[row])
                weights[feature_sets[row]] += step * vectors[row]
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _fit_calibrated_svm(
    feature_sets: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit an SVM and calibrate its margins to log odds using stratified cross-validation."""
    if (labels > 0).all() or (labels < 0).all():
        zeros = np.zeros(_NUM_FEATURES, np.float32)
        return QualityModel(zeros, zeros, np.inf if (labels > 0).all() else -np.inf)
    by_class = np.argsort(labels, kind="stable")
    margins = np.zeros(len(feature_sets))
    for fold in range(min(_NUM_FOLDS, len(feature_sets))):
        val_indices = by_class[fold::_NUM_FOLDS]
        train_indices = np.setdiff1d(by_class, val_indices)
        val_features = [feature_sets[row] for row in val_indices]
        model = _fit_svm(
            [feature_sets[row] for row in train_indices], labels[train_indices], cost
        )
        margins[val_indices] = model.margins(
            np.concatenate(val_features), np.array([*map(len, val_features)])
        )
    slope, intercept = _fit_platt_scaling(margins, labels > 0)
    model = _fit_svm(feature_sets, labels, cost)
    return replace(
        model, weights=model.weights * slope, bias=model.bias * slope + intercept
    )


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling. A prior that maps a margin of 1 to 98% stabilises small samples."""
    design = np.column_stack((margins, np.ones(len(margins))))
    prior = np.array([4.0, 0.0])
    coefs = prior.copy()
    for _ in range(100):
        probs = _logistic(design @ coefs)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (probs - is_positive) + coefs - prior
        )
        coefs -= step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
