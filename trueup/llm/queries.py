"""Queries that run each operator on a full table in a corpus directory with production settings.

Large outputs, such as token ids and cleaned texts, are summarised by their size and SHA-256
digest so that two runs can be compared cheaply.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.llm.bpe import Vocabulary, with_decoded_text, with_token_ids
from trueup.llm.html_extraction import fit_block_labeller, with_main_text
from trueup.llm.language import fit_language_model, with_language
from trueup.llm.mixing import assign_cyclic_weights, plan_mix, with_copies, count_words
from trueup.llm.near_duplicates import near_duplicate_groups
from trueup.llm.neighbours import build_index, search
from trueup.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from trueup.llm.quality_rules import evaluate_quality
from trueup.llm.quotations import format_chats
from trueup.llm.repeats import repeated_spans, repeated_word_spans, remove_spans
from trueup.llm.shingles import SimilarityConfig
from trueup.llm.tables import read_corpus_table, is_holdout
from trueup.llm.tasks import make_batch_udf
from trueup.operators.joins import lookup_join

MIN_QUALITY_SCORE = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def quality_model(spark: SparkSession, input_dir: str) -> QualityModel:
    """Train the quality classifier on labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, input_dir, "labels").filter(~is_holdout())
    return fit_quality_model(read_corpus_table(spark, input_dir, "documents"), labels)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality and flag those that meet ``MIN_QUALITY_SCORE``."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return with_quality_score(docs, quality_model(spark, input_dir)).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def quality_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    return evaluate_quality(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def with_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, the token count, and digests of the ids and the decoded text.

    The vocabulary is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return with_decoded_text(with_token_ids(docs, vocabulary), vocabulary).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": make_batch_udf(docs.sparkSession, _hash_token_ids, "string")(
                "token_ids"
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests."""
    tokenized = with_round_trip(
        read_corpus_table(spark, input_dir, "documents"), tokenizer_dir
    )
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, including repeats."""
    sizes = count_words(read_corpus_table(spark, input_dir, "documents"))
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies(sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=3, percent=85))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, input_dir, "pages")
    return with_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each document after removing all 400-byte substrings repeated in the corpus.

    A duplicated 50-word passage is often shorter than that and is retained. ``n_repeated_words``
    counts the words in all 50-word sequences repeated in the corpus, whether removed or not.
    """
    docs = read_corpus_table(spark, input_dir, "documents")
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    cleaned_text = F.array_join(F.col("kept_parts").cast("array<string>"), "")
    digests = remove_spans(docs, repeated_spans(docs, min_bytes=400)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length(cleaned_text)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(cleaned_text, 256).alias("kept_sha256"),
    )
    n_words = F.aggregate(
        "word_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    counts = repeated_word_spans(docs, min_words=50).select(
        "doc_id", n_words.cast("long").alias("n_repeated_words")
    )
    return lookup_join(digests, counts, ["doc_id"]).fillna(0, "n_repeated_words")


def reply_ordered_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as a chat in reply order, with quoted text removed."""
    return format_chats(read_corpus_table(spark, input_dir, "conversations"))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return with_language(docs, fit_language_model(docs.filter(~is_holdout()))).select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())
