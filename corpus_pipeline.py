"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
All but the last preserve the input schema and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.llm.mixing import (
    assign_cyclic_weights,
    resample_documents,
    plan_mix,
    count_words,
)
from trueup.llm.near_duplicates import remove_near_duplicates
from trueup.llm.quality_classifier import with_quality_score
from trueup.llm.queries import (
    MIN_QUALITY_SCORE,
    SOURCE_WEIGHTS,
    quality_model,
    with_round_trip,
)
from trueup.llm.repeats import min_length_filter, remove_repeated_text
from trueup.llm.tables import read_corpus_table
from trueup.sources.scratch import keep

# A repeated passage is removed if it reaches either the word or the byte threshold.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 400

# Minimum repeat length to search for: 50 three-letter words. Typical prose has longer words.
MIN_REPEAT_BYTES = 4 * PASSAGE_WORDS - 1


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    scored_df = with_quality_score(packed_df, quality_model(spark, sf_dir))
    return scored_df.filter(F.col("score") >= MIN_QUALITY_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing at least 80% of their 5-word shingles, keeping the lowest ID.

    Duplicate rows are collapsed into one. All documents with no words are retained.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of long repeated passages and recompute ``n_chars``.

    Documents emptied by the removal are dropped. Shorter repeats, such as a quoted sentence,
    are preserved, as are texts that were already null or empty.
    """
    deduped_df = remove_repeated_text(
        docs, MIN_REPEAT_BYTES, min_length_filter(PASSAGE_WORDS, PASSAGE_BYTES)
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights. A document may appear up to three times with the same ID."""
    word_counts = count_words(docs)
    return resample_documents(
        docs, plan_mix(word_counts, assign_cyclic_weights(word_counts, SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs per row (none for null text), with digests of the IDs and decoded text."""
    return with_round_trip(docs).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the cluster's shared directory and read back.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
