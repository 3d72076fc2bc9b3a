"""Exact substring deduplication: remove repeated passages of a minimum length using suffix arrays.

``suffix_index`` finds candidate suffixes that share a prefix. This module fetches their text
segments and compares them byte by byte in groups of bounded size. Oversized groups, caused for
example by a licence in every third document, are split: identical segments need no comparison,
and the rest are cut by lead (anchor offset) into shorter segments, which have more bytes in common
to group by. After a few iterations, a segment is a single window. Results are exact at any scale.

Every occurrence of a passage is removed, including the first. Texts are processed as UTF-8 bytes,
null text is treated as empty, and matches never cross document boundaries. Rows that share an id
must be duplicates; they count as one document and get the same result. Rows with a null id are
left unchanged.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueup.llm.frames import workspace
from trueup.llm.suffix_index import SuffixIndex
from trueup.llm.suffixes import Windows
from trueup.llm.tasks import make_batch_udf, map_groups, encode_utf8
from trueup.llm.texts import WORD_PATTERN, Texts, counts_to_offsets, run_starts
from trueup.operators.joins import lookup_join, bloom_prefilter, sparse_lookup_join
from trueup.operators.totals import union_all
from trueup.sources.scratch import keep

_DOC_KEY = ["doc_id"]
_SPAN_COLUMNS = ["doc_id", "start", "end"]
_GROUP_KEY = ["group"]
_VARIANT_KEY = ["group", "lead", "piece"]

# Number of ranges that a segment's leads are split into per iteration.
_PARTS = 7

_HASH_BYTES = 8


def repeated_spans(
    docs: DataFrame, min_bytes: int = 400, *, batches: int = 4, max_group: int = 1000
) -> DataFrame:
    """Return the ``spans`` per ``doc_id`` covered by repeated substrings of at least ``min_bytes``.

    Builds a temporary index of the whole corpus in the given number of ``batches``. To keep an
    index for future batches, use ``SuffixIndex`` and ``verify_matches``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").filter(F.isnotnull("doc_id"))
    with workspace(spark) as outer_scratch:
        with workspace(spark) as scratch:
            index = SuffixIndex(spark, f"{scratch.folder}/index", min_bytes)
            batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
            suffixes = scratch.keep(
                index.suffixes(docs).withColumn("batch", batch), "batch"
            )
            for batch_id in range(batches):
                index.add(
                    batch_id, suffixes.filter(F.col("batch") == batch_id).drop("batch")
                )
            matches = outer_scratch.keep(index.matches().drop("head"))
        return verify_matches(docs, matches, index.windows, max_group)


def repeated_word_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return the ``word_spans`` per ``doc_id`` covered by repeated runs of at least ``min_words``.

    ``start`` and the exclusive ``end`` are word offsets. The index is built on 64-bit word hashes,
    so word length and whitespace do not affect matching.
    """
    spark = docs.sparkSession
    hashes = make_batch_udf(spark, _word_hashes, "binary")(encode_utf8("text"))
    docs = docs.filter(F.isnotnull("doc_id")).select("doc_id", hashes.alias("text"))
    # Prefixes made of hashes do not compress, but their digests are small enough for one batch.
    digest = F.when(F.isnotnull("head"), F.unhex(F.hex(F.xxhash64("head"))))
    with workspace(spark) as scratch:
        index = SuffixIndex(spark, f"{scratch.folder}/index", min_words * _HASH_BYTES)
        index.add(0, scratch.keep(index.suffixes(docs).withColumn("head", digest)))
        spans = verify_matches(
            docs, scratch.keep(index.matches().drop("head")), index.windows
        )
    return spans.select(
        "doc_id", F.transform("spans", _to_word_span).alias("word_spans")
    )


def verify_matches(
    corpus: DataFrame, matches: DataFrame, windows: Windows, max_group: int = 1000
) -> DataFrame:
    """Verify an index's candidate ``matches`` against ``corpus`` and return the repeated spans.

    Returns one row per document with repeats. ``spans`` lists its maximal spans in order, each
    with a ``start`` and an exclusive ``end``.

    Args:
        max_group: Maximum number of segments that one task compares with each other.
    """
    with workspace(corpus.sparkSession) as scratch:
        verified = [matches.filter(F.isnull("anchor")).select(*_SPAN_COLUMNS)]
        segments = _extract_segments(
            corpus, matches.filter(F.isnotnull("anchor")), windows
        )
        segments, num_leads, small_groups = scratch.keep(segments), windows.leads, []
        while True:
            group_sizes = segments.groupBy("group").count()
            oversized = scratch.keep(
                group_sizes.filter(F.col("count") > max_group).select("group")
            )
            small_groups.append(
                lookup_join(segments, oversized, _GROUP_KEY, "left_anti")
            )
            if oversized.isEmpty():
                break
            segments = lookup_join(segments, oversized, _GROUP_KEY, "left_semi")
            variants = scratch.keep(_deduplicate_segments(segments))
            duplicates = lookup_join(
                segments,
                variants.filter(F.col("copies") > 1),
                _VARIANT_KEY,
                "left_semi",
            )
            end = F.col("start") + F.length("piece")
            verified.append(duplicates.withColumn("end", end).select(*_SPAN_COLUMNS))
            if num_leads == 1:
                break
            num_leads = math.ceil(num_leads / _PARTS)
            segments = scratch.keep(_cut(variants, num_leads, windows))
        return keep(
            _merge_overlapping_spans(
                union_all(
                    *verified, _find_shared_spans(union_all(*small_groups), windows)
                )
            )
        )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    predicate: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``spans`` (empty if there are none) and ``kept_parts``, the bytes outside those spans.

    Args:
        predicate: Takes a span's bytes and returns whether to remove it. By default, all spans
            are removed.
    """
    spans = spans.withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    df = sparse_lookup_join(docs.drop("spans"), spans, _DOC_KEY)
    df = df.withColumn("spans", F.coalesce("spans", F.array()))
    text = encode_utf8("text")
    starts = F.array_prepend(F.col("spans")["end"], 0)
    ends = F.array_append(F.col("spans")["start"], F.length(text))
    df = df.withColumn("kept_parts", F.explode(F.array(text)))
    full_text = F.col("kept_parts")
    if predicate:
        selected = F.filter(
            "spans",
            lambda span: predicate(_slice_bytes(full_text, span["start"], span["end"])),
        )
        df = df.withColumn("spans", F.explode(F.array(selected)))
    parts = F.zip_with(
        starts, ends, lambda start, end: _slice_bytes(full_text, start, end)
    )
    return df.withColumn("kept_parts", parts)


def min_length_filter(min_words: int, min_bytes: int) -> Callable[[Column], Column]:
    """Return a predicate that selects spans of at least ``min_words`` or ``min_bytes``.

    The byte threshold covers scripts that are written without spaces.
    """

    def is_long_enough(passage: Column) -> Column:
        word_count = F.regexp_count(
            F.make_valid_utf8(passage.cast("string")), F.lit(WORD_PATTERN)
        )
        return (F.length(passage) >= min_bytes) | (word_count >= min_words)

    return is_long_enough


def remove_repeated_text(
    docs: DataFrame,
    min_bytes: int = 400,
    predicate: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove repeated spans from ``text`` and drop any modified document that has no words left.

    A character split by a span boundary is removed entirely. See ``remove_spans`` for
    ``predicate``.
    """
    spans = repeated_spans(docs, min_bytes)
    df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    df = remove_spans(df, spans, predicate)
    has_spans = F.size("spans") > 0
    remaining_text = F.array_join(F.transform("kept_parts", _trim_to_valid_utf8), "")
    text = F.when(has_spans, remaining_text).otherwise(F.col("text"))
    df = df.select(
        has_spans.alias("is_cut"), F.explode(F.array(text)).alias("text"), "row"
    )
    df = df.filter(~F.col("is_cut") | F.col("text").rlike(WORD_PATTERN))
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )


def _word_hashes(batch: pa.Array) -> pa.Array:
    texts = Texts(batch)
    words = texts.words()
    offsets = counts_to_offsets(texts.count_owners(words.owners))
    hashes = np.split(texts.hashes(words).astype("<u8"), offsets[1:-1])
    return pa.array([doc_hashes.tobytes() for doc_hashes in hashes], pa.binary())


def _to_word_span(span: Column) -> Column:
    """Convert a byte span over word hashes to word offsets.

    Rounds inward, because a span can extend into adjacent hashes that only partially match.
    """
    start = F.ceil(span["start"] / _HASH_BYTES)
    end = F.floor(span["end"] / _HASH_BYTES)
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _trim_to_valid_utf8(part: Column) -> Column:
    text = part.cast("string")
    trimmed = F.btrim(F.make_valid_utf8(text), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.when(F.is_valid_utf8(text), text).otherwise(trimmed)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def _extract_segments(
    corpus: DataFrame, matches: DataFrame, windows: Windows
) -> DataFrame:
    """Return each match's bytes, prefix hash (``group``) and the ``lead`` of its first window."""
    positions = F.collect_set(F.struct("start", "anchor", "end")).alias("places")
    texts = corpus.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    texts = bloom_prefilter(texts, matches, _DOC_KEY).join(
        matches.groupBy(_DOC_KEY).agg(positions), _DOC_KEY
    )
    text = F.col("text")

    def to_segment(position: Column) -> Column:
        prefix = _slice_bytes(
            text, position["anchor"], position["anchor"] + windows.head
        )
        return F.struct(
            F.xxhash64(prefix).alias("group"),
            position["start"].alias("start"),
            (position["anchor"] - position["start"]).alias("lead"),
            _slice_bytes(text, position["start"], position["end"]).alias("piece"),
        )

    return texts.dropDuplicates(_DOC_KEY).select(
        "doc_id", F.inline(F.transform("places", to_segment))
    )


def _find_shared_spans(segments: DataFrame, windows: Windows) -> DataFrame:
    """For each segment, return the span of windows it shares with other segments in its group."""

    def compare_segments(groups: pa.Table) -> pa.Table:
        texts = groups["piece"].to_pylist()
        leads = groups["lead"].to_numpy()
        key_to_id = {}
        keys = zip(texts, leads.tolist(), strict=True)
        variant_ids = np.array(
            [key_to_id.setdefault(key, len(key_to_id)) for key in keys]
        )
        _, first_rows, counts = np.unique(
            variant_ids, return_index=True, return_counts=True
        )
        group_sizes = np.diff(
            run_starts(groups["group"].to_numpy()[first_rows]), append=len(first_rows)
        )
        needs_comparison = np.repeat(group_sizes > 1, group_sizes)
        max_leads, min_leads = np.full((2, len(first_rows)), -1)
        if needs_comparison.any():
            rows = first_rows[needs_comparison]
            lead_bounds = windows.shared_leads(
                [texts[row] for row in rows], leads[rows].tolist()
            )
            max_leads[needs_comparison], min_leads[needs_comparison] = lead_bounds
        lengths = [len(text) for text in texts]
        starts = groups["start"].to_numpy()
        is_duplicate = counts[variant_ids] > 1
        ends = starts + np.where(
            is_duplicate, lengths, leads - min_leads[variant_ids] + windows.size
        )
        starts = starts + np.where(is_duplicate, 0, leads - max_leads[variant_ids])
        spans = pa.table(
            [groups["doc_id"], np.int32(starts), np.int32(ends)], _SPAN_COLUMNS
        )
        return spans.filter(is_duplicate | (max_leads[variant_ids] >= 0))

    return map_groups(
        segments, "group", compare_segments, "doc_id long, start int, end int"
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its count (``copies``) and its first position."""
    first_position = F.min(F.struct("doc_id", "start")).alias("first")
    variants = segments.groupBy(*_VARIANT_KEY).agg(
        F.count("*").alias("copies"), first_position
    )
    return variants.select(*_VARIANT_KEY, "copies", "first.*")


def _cut(segments: DataFrame, num_leads: int, windows: Windows) -> DataFrame:
    """Split each segment into ranges of ``num_leads`` leads.

    All windows in a range share a long common substring, which is hashed into the new group key.
    """
    lead = F.col("lead")
    segment = F.col("piece")
    part = F.col("part")
    last_lead = lead + windows.size - F.length(segment)
    low = part * num_leads
    high = part * num_leads + num_leads - 1
    max_lead = F.least(lead, high)
    min_lead = F.greatest(last_lead, low)
    common_substring = _slice_bytes(segment, lead - low, lead - high + windows.size)
    parts = F.sequence(
        (last_lead / num_leads).cast("int"), (lead / num_leads).cast("int")
    )
    return segments.withColumn("part", F.explode(parts)).select(
        "doc_id",
        F.xxhash64(low, high, common_substring).alias("group"),
        (F.col("start") + lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        _slice_bytes(segment, lead - max_lead, lead - min_lead + windows.size).alias(
            "piece"
        ),
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
