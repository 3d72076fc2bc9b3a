"""Near-duplicate detection using LSH on banded min-max hashes, verified on full shingle sets.

No step enumerates all pairs in a bucket, since one bucket may hold a large part of the corpus.

1. Documents with identical shingle sets are deduplicated.
2. The smallest id in a bucket is its *pivot*, and buckets with the same pivot form a
   *candidate group*. Any two documents that share a band also share a candidate group.
3. Each document is compared within one group, against the pivot and a bounded block of other
   members. This connects nearly all of a large cluster at linear cost.
4. Groups that still span several components are compared exhaustively: members outside the
   largest component against all members, block by block. Multi-block groups are first reduced by
   prefix filtering on rare shingles. This loses no matches, and breaks up groups whose documents
   share only a template.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueup.llm.components import find_connected_components, map_to_component_roots
from trueup.llm.frames import workspace
from trueup.llm.shingles import SimilarityConfig
from trueup.llm.tasks import make_batch_udf, map_groups, encode_utf8
from trueup.llm.texts import counts_to_offsets, run_starts
from trueup.operators.joins import (
    anti_join,
    lookup_join,
    bloom_prefilter,
    sparse_lookup_join,
)
from trueup.operators.totals import union_all
from trueup.sources.scratch import ScratchSpace, keep

_DOC_KEY = ["doc_id"]
_PIVOT_KEY = ["pivot"]
_BUCKET_KEY = ["bucket"]

# Fixed overhead added to each document's shingle count, which bounds the documents per block.
_DOCUMENT_WEIGHT = 500

# A shingle is rare if it occurs in at most this many documents of large candidate groups.
# Results are exact for any value.
_MAX_RARE_DOC_FREQUENCY = 64


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is kept. Rows with a null id, or whose ``text`` is null or has no words, never match.
    Rows with the same id must be duplicates, and get the same result. Other columns are ignored.

    Args:
        block_weight: Approximate shingle count per block. A task compares two blocks at a time.
    """
    docs = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    with workspace(docs.sparkSession) as scratch:
        signatures = scratch.keep(_compute_signatures(docs, similarity))
        is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        distinct_signatures = scratch.keep(
            signatures.filter(is_matchable)
            .groupBy("digest", "n_shingles", "bands")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        buckets = distinct_signatures.select(
            "doc_id", "n_shingles", F.explode("bands").alias("bucket")
        )
        candidates = scratch.keep(_build_candidate_groups(buckets))
        texts = bloom_prefilter(docs, candidates, _DOC_KEY).join(
            candidates, _DOC_KEY, "left_semi"
        )
        texts = scratch.keep(texts.dropDuplicates(_DOC_KEY))
        comparison = _TiledComparison(similarity, block_weight, texts, scratch)
        initial_roots = comparison.with_pivots(candidates)
        merged_roots = comparison.across_components(candidates, initial_roots)

        digest_roots = distinct_signatures.select(
            "digest", F.col("doc_id").alias("component_id")
        )
        digest_roots = map_to_component_roots(
            map_to_component_roots(digest_roots, "component_id", initial_roots),
            "component_id",
            merged_roots,
        )
        component = F.when(is_matchable, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        return keep(
            lookup_join(signatures, digest_roots, ["digest"]).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                F.equal_null("doc_id", component).alias("kept"),
            )
        )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all its columns. Also drop duplicate rows."""
    duplicate_ids = keep(
        near_duplicate_groups(docs, similarity)
        .groupBy(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "kept")
        .count()
        .filter(F.isnotnull("doc_id") & (~F.col("kept") | (F.col("count") > 1)))
    )
    repeated_ids = duplicate_ids.filter("kept")
    repeated_rows = bloom_prefilter(docs, repeated_ids, _DOC_KEY).join(
        repeated_ids, _DOC_KEY, "left_semi"
    )
    return sparse_lookup_join(docs, duplicate_ids, _DOC_KEY, "left_anti").unionByName(
        repeated_rows.dropDuplicates(_DOC_KEY)
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        sizes = np.array([*map(len, shingle_sets)], np.int64)
        keys = similarity.band_keys([*filter(len, shingle_sets)]).ravel()
        bands = pa.ListArray.from_arrays(
            counts_to_offsets((sizes > 0) * similarity.bands), keys
        )
        digests = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
        return pa.StructArray.from_arrays(
            [sizes, digests, bands], ["n_shingles", "digest", "bands"]
        )

    signature_udf = make_batch_udf(
        docs.sparkSession,
        compute_batch_signatures,
        "n_shingles long, digest binary, bands array<long>",
    )
    return docs.select("doc_id", F.inline(F.array(signature_udf("text"))))


def _build_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Return the members of each candidate group, including its ``pivot``."""
    pivots = (
        buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    members = lookup_join(
        bloom_prefilter(buckets, pivots, _BUCKET_KEY), pivots, _BUCKET_KEY, "inner"
    )
    return members.select("pivot", "doc_id", "n_shingles").distinct()


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT)


def _assigned_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), block_count_col)


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)


class _TiledComparison:
    """Compares the ``texts`` within candidate groups in *tiles* of one or two blocks."""

    def __init__(
        self,
        similarity: SimilarityConfig,
        block_weight: int,
        texts: DataFrame,
        scratch: ScratchSpace,
    ):
        self._similarity = similarity
        self._block_weight = block_weight
        self._texts = texts
        self._scratch = scratch

    def with_pivots(self, candidates: DataFrame) -> DataFrame:
        """Find initial components by comparing each document only in its smallest pivot's group."""
        members = (
            candidates.filter(F.col("pivot") != F.col("doc_id"))
            .groupBy("doc_id", "n_shingles")
            .agg(F.min("pivot").alias("pivot"))
        )
        pivots = members.groupBy("pivot").agg(
            self._blocks(_total_weight()).alias("blocks")
        )
        assignments = lookup_join(members, pivots, _PIVOT_KEY)
        assignments = assignments.select(
            "pivot", _assigned_block_id("blocks").alias("block"), "doc_id"
        )
        assignments = assignments.union(
            pivots.select("pivot", F.explode(_all_block_ids("blocks")), "pivot")
        )
        return self._components(
            assignments.select(
                F.xxhash64("pivot", "block").alias("tile"),
                "doc_id",
                F.col("doc_id").alias("label"),
                F.lit(True).alias("is_probe"),
            )
        )

    def across_components(
        self, candidates: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Merge existing ``components`` using the remaining matches in each candidate group."""
        members = self._divided(candidates, components)
        large_groups = members.filter(F.col("blocks") > 1)
        if not large_groups.isEmpty():
            prefix_filtered = self._divided(self._narrowed(large_groups), components)
            members = members.filter(F.col("blocks") == 1).unionByName(prefix_filtered)
        minority_members = members.filter(F.col("label") != F.col("main_label"))
        probes = minority_members.withColumn("row", _assigned_block_id("stray_blocks"))
        probes = probes.withColumn("column", F.explode(_all_block_ids("blocks")))
        targets = members.withColumn("row", F.explode(_all_block_ids("stray_blocks")))
        targets = targets.withColumn("column", _assigned_block_id("blocks"))
        return self._components(
            probes.withColumn("is_probe", F.lit(True))
            .unionByName(targets.withColumn("is_probe", F.lit(False)))
            .groupBy(
                F.xxhash64("pivot", "row", "column").alias("tile"), "doc_id", "label"
            )
            .agg(F.max("is_probe").alias("is_probe"))
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self._block_weight)

    def _divided(self, candidates: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of multi-component groups, with their component id as ``label``."""
        members = map_to_component_roots(
            candidates.withColumn("label", F.col("doc_id")), "label", components
        )
        unresolved_groups = (
            members.groupBy("pivot", "label")
            .agg(_total_weight().alias("weight"))
            .groupBy("pivot")
            .agg(
                F.max_by("label", F.struct("weight", "label")).alias("main_label"),
                self._blocks(F.sum("weight")).alias("blocks"),
                self._blocks(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
            )
            .filter(F.col("stray_blocks") > 0)
        )
        return self._scratch.keep(
            lookup_join(members, unresolved_groups, _PIVOT_KEY, "inner")
        )

    def _narrowed(self, members: DataFrame) -> DataFrame:
        """Split large candidate groups by prefix filtering, preserving all matches.

        A near duplicate can lack only a few of a document's shingles, so the rarest shingle that
        two near duplicates share is among the rarest few of each: its *prefix*. Either that shingle
        is rare, and the documents containing it form a small group, or both documents have too few
        rare shingles to fill their prefix. Only the latter documents stay in the large groups.
        """
        shingles = self._shingles(members)
        doc_frequency = F.col("holders")
        rare = self._scratch.keep(
            shingles.groupBy("bucket")
            .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("holders"))
            .filter(doc_frequency <= _MAX_RARE_DOC_FREQUENCY)
        )
        shared = rare.filter(doc_frequency > 1)
        shared = lookup_join(
            bloom_prefilter(shingles, shared, _BUCKET_KEY), shared, _BUCKET_KEY, "inner"
        )
        unique_counts = (
            rare.filter(doc_frequency == 1)
            .groupBy(F.col("pivot").alias("doc_id"), doc_frequency)
            .count()
        )
        sizes = members.select("doc_id", "n_shingles").distinct()
        doc_window = Window.partitionBy("doc_id")
        remaining = F.col("n_shingles") - F.sum("count").over(
            doc_window.orderBy(doc_frequency, "bucket")
        )
        ranked = self._scratch.keep(
            union_all(unique_counts, shared.withColumn("count", F.lit(1)))
            .join(sizes, _DOC_KEY)
            .select("pivot", "doc_id", "n_shingles", remaining.alias("left"))
        )
        scaled_min_overlap = self._similarity.percent * F.col("n_shingles")
        prefixes = ranked.filter(
            F.isnotnull("pivot") & (100 * (F.col("left") + 1) >= scaled_min_overlap)
        )
        fallback_members = anti_join(
            members, ranked.filter(100 * F.col("left") < scaled_min_overlap), _DOC_KEY
        )
        return (
            union_all(prefixes, fallback_members)
            .select("pivot", "doc_id", "n_shingles")
            .distinct()
        )

    def _shingles(self, members: DataFrame) -> DataFrame:
        similarity = self._similarity

        def extract_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = [hashes.view(np.int64) for hashes in similarity.sets(texts)]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        shingle = F.explode(
            make_batch_udf(members.sparkSession, extract_shingles, "array<long>")(
                "text"
            )
        )
        texts = self._texts.join(members, _DOC_KEY, "left_semi")
        return self._scratch.keep(texts.select("doc_id", shingle.alias("bucket")))

    def _components(self, assignments: DataFrame) -> DataFrame:
        """Find components by linking each probe's ``label`` to its near duplicates per ``tile``."""
        similarity = self._similarity

        def find_edges(tiles: pa.Table) -> pa.Table:
            shingle_sets = similarity.sets(tiles["text"].combine_chunks())
            labels = tiles["label"].to_numpy()
            is_probe = tiles["is_probe"].to_numpy()
            edges = []
            for start, end in pairwise(
                (*run_starts(tiles["tile"].to_numpy()), tiles.num_rows)
            ):
                probes = np.flatnonzero(is_probe[start:end])
                edges += similarity.links(
                    shingle_sets[start:end], labels[start:end], probes
                )
            return pa.table(
                [*np.array(edges, np.int64).reshape(-1, 2).T], ["high", "low"]
            )

        tiles = lookup_join(assignments, self._texts, _DOC_KEY, "inner").drop("doc_id")
        return find_connected_components(
            map_groups(tiles, "tile", find_edges, "high long, low long"), self._scratch
        )
