"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word is a lowercased run of Unicode letters and marks. A word in any language's vocabulary is
scored by its log frequency in each language. An out-of-vocabulary word gets the mean score of its
known n-grams, at the longest width with a match. Entries missing from a language incur a fixed
penalty.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trueup.llm.frames import workspace
from trueup.llm.tasks import (
    make_batch_udf,
    map_batches,
    encode_utf8,
    with_column_no_pushdown,
)
from trueup.llm.texts import (
    Texts,
    expand_counts,
    mix64,
    counts_to_offsets,
    window_hashes,
)
from trueup.operators.joins import lookup_join

UNDETERMINED = "und"

# N-gram widths of the model's tables, in backoff order. Width 0 means whole words.
_NGRAM_WIDTHS = (0, 4, 3, 2, 1)
_TABLE_KEY = ["lang", "width"]

# Log penalty for an entry missing from a language, relative to the rarest entry of the same width.
_PENALTY = math.log(10)


@dataclass(frozen=True)
class Frequencies:
    """Lookup table for one width: sorted hashes, each with a language and gain over the penalty."""

    keys: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier. ``languages`` is sorted by descending word count to break ties."""

    languages: list[str]
    tables: dict[int, Frequencies]

    def identify(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return _build_predictions(
                np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
            )
        words, text_ids, has_letter = _words(texts)
        word_ids, lang_ids, gains = self._evidence(words.dictionary)
        totals = np.empty((len(self.languages), len(texts)))
        for lang_id, total in enumerate(totals):
            lang_mask = lang_ids == lang_id
            word_scores = np.bincount(
                word_ids[lang_mask], gains[lang_mask], len(words.dictionary)
            )
            total[:] = np.bincount(
                text_ids, word_scores[words.indices.to_numpy()], len(texts)
            )
        # Words in a text are not independent, so divide scores by the square root of the word count.
        temperature = np.sqrt(np.bincount(text_ids, minlength=len(texts)).clip(1))
        confidence = 1 / np.exp((totals - totals.max(axis=0)) / temperature).sum(axis=0)
        best = np.array(self.languages, object)[totals.argmax(axis=0)]
        return _build_predictions(
            np.where(has_letter, best, UNDETERMINED), confidence * has_letter
        )

    def _evidence(self, words: pa.Array) -> list[np.ndarray]:
        """Return parallel arrays of word indices, language indices and gains.

        The gains for a (word, language) pair sum to the word's score in that language.
        """
        unmatched, matches = np.arange(len(words)), []
        for width, table in self.tables.items():
            keys, word_ids = _keys(words.take(unmatched), width)
            order = np.argsort(keys)
            keys, word_ids = keys[order], word_ids[order]
            starts = np.searchsorted(table.keys, keys)
            counts = np.searchsorted(table.keys, keys, "right") - starts
            hits = np.bincount(word_ids, counts > 0, len(unmatched))
            key_indices, offsets = expand_counts(counts)
            rows = starts[key_indices] + offsets
            word_ids = word_ids[key_indices]
            matches.append(
                (
                    unmatched[word_ids],
                    table.languages[rows],
                    table.gains[rows] / hits[word_ids],
                )
            )
            unmatched = unmatched[hits == 0]
        return [*map(np.concatenate, zip(*matches, strict=True))]


def fit_language_model(docs: DataFrame, max_entries: int = 1_000_000) -> LanguageModel:
    """Fit a model on word and n-gram counts from the full ``text`` of rows with non-null ``lang``.

    Args:
        max_entries: Maximum model size, at 16 bytes per entry. Each language and width gets an
            equal quota for its most frequent entries. Pruned words are scored by their n-grams.
    """
    texts = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), encode_utf8("text").alias("text")
    )
    occurrences = F.sum("n").alias("n")
    with workspace(docs.sparkSession) as scratch:
        words = map_batches(texts, _count_words, "lang string, word string, n long")
        words = words.groupBy("lang", "word").agg(occurrences)
        counts = map_batches(
            words, _count_keys, "lang string, width int, key long, n long"
        )
        counts = scratch.keep(counts.groupBy(*_TABLE_KEY, "key").agg(occurrences))
        quota = max_entries // (
            len(_NGRAM_WIDTHS) * max(counts.select("lang").distinct().count(), 1)
        )
        top_counts = lookup_join(
            counts, _compute_count_cutoffs(counts, quota), _TABLE_KEY
        ).filter(F.col("n") >= F.col("least"))
        entries = top_counts.select(*_TABLE_KEY, "key", "n", "total").toArrow()
    sizes = entries.group_by(["lang"]).aggregate([("total", "min")])
    languages = sizes.sort_by([("total_min", "descending"), ("lang", "ascending")])[
        "lang"
    ]
    tables = {
        width: _build_frequencies(entries.filter(pc.field("width") == width), languages)
        for width in _NGRAM_WIDTHS
    }
    return LanguageModel(languages.to_pylist(), tables)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` (0 to 1) for the full ``text``, with no shuffle.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    Text with only unseen letters gets the language with the most training words and a
    chance-level score.
    """
    identify = make_batch_udf(
        docs.sparkSession, model.identify, "lang_pred string, score double"
    )
    prediction = F.col("score")
    return with_column_no_pushdown(
        docs, "score", identify(encode_utf8("text"))
    ).withColumns({"lang_pred": prediction["lang_pred"], "score": prediction["score"]})


def _build_predictions(languages: np.ndarray, scores: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the words in ``texts``, each word's text index, and whether each text has a letter."""
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    offsets = counts_to_offsets([len(text) + 1 for text in decoded])
    code_points = _code_points(" ".join([*decoded, ""]))
    is_letter = np.zeros(code_points.max() + 1, bool)
    char_map = np.full(len(is_letter), ord(" "), np.uint32)
    for cp in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(cp))[0] in "LM":
            char_map[cp], is_letter[cp] = ord(chr(cp).lower()[0]), chr(cp).isalpha()
    normalized = char_map[code_points].tobytes().decode("utf-32-le")
    tokens = pc.ascii_split_whitespace(
        pa.array([normalized[a:b].strip() for a, b in pairwise(offsets)])
    )
    words = tokens.flatten()
    text_ids = tokens.value_parent_indices()
    is_word = pc.not_equal(words, "")
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
    return (
        words.filter(is_word).dictionary_encode(),
        text_ids.filter(is_word).to_numpy(),
        has_letter,
    )


def _keys(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words (width 0) or their space-padded n-grams, with word indices."""
    if width == 0:
        texts = Texts(words)
        return texts.hashes(texts.lines()).view(np.int64), np.arange(len(words))
    code_points = _code_points(f" {'  '.join(words.to_pylist())} " * bool(len(words)))
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    hashes, starts = window_hashes(mix64(code_points), word_ids, width)
    is_valid = (code_points[starts] != ord(" ")) | (width > 1)
    return hashes[is_valid].view(np.int64), word_ids[starts[is_valid]]


def _group_by_language(rows: pa.Table) -> Iterator[tuple[pa.Scalar, pa.Table]]:
    for lang in rows["lang"].unique():
        yield lang, rows.filter(pc.equal(rows["lang"], lang))


def _count_words(texts: pa.Table) -> pa.Table:
    results = []
    for lang, group in _group_by_language(texts):
        words, _, _ = _words(group["text"])
        counts = np.bincount(words.indices.to_numpy())
        results.append(
            {
                "lang": pa.repeat(lang, len(counts)),
                "word": words.dictionary,
                "n": counts,
            }
        )
    return pa.concat_tables(map(pa.table, results))


def _count_keys(words: pa.Table) -> pa.Table:
    results = []
    for (lang, group), width in product(_group_by_language(words), _NGRAM_WIDTHS):
        keys, word_ids = _keys(group["word"].combine_chunks(), width)
        keys = pa.array(keys).dictionary_encode()
        counts = np.bincount(keys.indices.to_numpy(), group["n"].to_numpy()[word_ids])
        results.append(
            {
                "lang": pa.repeat(lang, len(counts)),
                "width": np.full(len(counts), width, np.int32),
                "key": keys.dictionary,
                "n": counts.astype(np.int64),
            }
        )
    return pa.concat_tables(map(pa.table, results))


def _compute_count_cutoffs(counts: DataFrame, quota: int) -> DataFrame:
    """Compute the ``total`` count and the cutoff (``least``) for each language and width.

    The cutoff is the lowest count that retains at most ``quota`` entries. Each window partition
    has one row per distinct count, so its size is bounded by roughly the square root of the total.
    """
    window = Window.partitionBy(*_TABLE_KEY)
    return (
        counts.groupBy(*_TABLE_KEY, "n")
        .count()
        .withColumn("reach", F.sum("count").over(window.orderBy(F.desc("n"))))
        .groupBy(*_TABLE_KEY)
        .agg(
            F.sum(F.col("n") * F.col("count")).alias("total"),
            F.min(F.when(F.col("reach") <= quota, F.col("n"))).alias("least"),
        )
    )


def _build_frequencies(entries: pa.Table, languages: pa.ChunkedArray) -> Frequencies:
    entries = entries.sort_by([("key", "ascending"), ("lang", "ascending")])
    log_freqs = np.log(entries["n"].to_numpy() / entries["total"].to_numpy())
    gains = (log_freqs - log_freqs.min(initial=0) + _PENALTY).astype(np.float32)
    lang_ids = pc.index_in(entries["lang"], languages.combine_chunks()).to_numpy()
    return Frequencies(entries["key"].to_numpy(), lang_ids, gains)
