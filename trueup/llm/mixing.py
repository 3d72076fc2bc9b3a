"""Resample sources to match target weights without sorting or shuffling documents.

Each source is repeated in full as many times as fits in its target. To fill the remainder,
documents whose id hash is below the source's threshold get one extra copy. A histogram of word
counts by hash locates the bucket containing the threshold, and only that bucket is refined,
until it holds one document. All budgets use the same hashes, so the mix for a smaller budget is
a subset of the mix for a larger one.

Documents are never truncated, so a source misses its target by at most half a document plus half
a word. A null source is treated as a regular source. Rows with the same id are sampled together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueup.llm.frames import with_global_row_number, workspace
from trueup.llm.texts import WORD_PATTERN
from trueup.operators.joins import lookup_join
from trueup.operators.totals import union_all
from trueup.sources.scratch import ScratchSpace, keep

_SOURCE_KEY = ["source"]
_PLAN_COLUMNS = ("budget", "source", "source_size", "target", "repeats")
_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the word count of ``text`` (0 for null)."""
    size = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    return keep(docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to sources, ordered by code point with null last."""
    with workspace(sizes.sparkSession) as scratch:
        sources = sizes.select("source").distinct()
        sources = with_global_row_number(
            sources, [F.asc_nulls_last("source")], "place", scratch
        )
        weight = F.lit([*map(float, weights)])[
            (F.col("place") % len(weights)).cast("int")
        ]
        return keep(sources.select("source", weight.alias("weight")))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``repeats`` and ``threshold`` per budget and source.

    Args:
        sizes: ``doc_id``, ``source`` and ``size``, in words or tokens. Scanned several times.
        weights: One ``weight`` per ``source``. Sources without a positive weight are excluded.
        budgets: The size of each mix, as a fraction of the total of ``sizes``.
        max_repeats: Caps each target at this multiple of its source size. The excess is
            redistributed to the other sources.
    """
    sizes = sizes.select(
        "source", F.zeroifnull("size").alias("size"), _sampling_hash().alias("draw")
    )
    with workspace(sizes.sparkSession) as scratch:
        totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = scratch.keep(
            lookup_join(totals, weights.select("source", "weight"), _SOURCE_KEY)
        )
        targets = union_all(
            *(
                _allocate_targets(sources, budget, max_repeats)
                for budget in set(budgets)
            )
        )
        return keep(
            _compute_thresholds(sizes.filter(F.col("size") > 0), targets, scratch)
        )


def with_copies(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add ``copies`` (how many times a row appears in the mix), ``source_size`` and ``target``."""
    rule_struct = F.struct("source_size", "target", "repeats", "threshold").alias(
        "copies"
    )
    rule = F.col("copies")
    rules = plan.filter(F.col("budget") == budget).select("source", rule_struct)
    copies = rule["repeats"] + (_sampling_hash() < rule["threshold"]).cast("int")
    return lookup_join(docs.drop("copies"), rules, _SOURCE_KEY).withColumns(
        {
            "copies": F.zeroifnull(copies).cast("int"),
            "source_size": rule["source_size"],
            "target": rule["target"],
        }
    )


def resample_documents(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0
) -> DataFrame:
    """Repeat or drop each row of ``docs`` according to the mix plan."""
    rows = with_copies(
        docs.select("doc_id", "source", F.struct("*").alias("row")), plan, budget
    )
    return rows.select(F.inline(F.array_repeat("row", "copies")))


def _sampling_hash() -> Column:
    """Hash ``doc_id`` with a salt, so the mix is independent of other id-hash samples."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit("mix"), "doc_id"), 64 - _SAMPLING_HASH_BITS
    )


def _allocate_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until no new source hits its cap."""
    limit = F.col("source_size") * max_repeats
    weight = F.greatest("weight", F.lit(0.0))
    remaining_words, uncapped_weight = 0.0, 1.0
    while True:
        is_capped = limit <= weight * remaining_words / uncapped_weight
        totals = sources.agg(
            (
                F.sum("source_size") * budget - F.sum(limit * is_capped.cast("int"))
            ).alias("words"),
            F.sum(F.when(~is_capped, weight)).alias("units"),
        ).first()
        if (
            not totals.units
            or totals.words / totals.units <= remaining_words / uncapped_weight
        ):
            target = F.least(limit, weight * remaining_words / uncapped_weight).cast(
                "double"
            )
            return sources.withColumns(
                {"budget": F.lit(float(budget)), "target": target}
            )
        remaining_words, uncapped_weight = totals


def _compute_thresholds(
    sizes: DataFrame, targets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    target_size = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    remainder, size = F.col("missing"), F.col("size")
    targets = targets.withColumns(
        {
            "repeats": F.call_function("div", target_size, source_size),
            "missing": target_size % source_size,
        }
    )
    resolved = [
        targets.filter(remainder == 0).select(
            *_PLAN_COLUMNS, F.lit(0).alias("threshold")
        )
    ]
    pending = targets.filter(remainder > 0).select(
        *_PLAN_COLUMNS, remainder, F.lit(0).alias("boundary")
    )
    bucket_window = Window.partitionBy("budget", "source").orderBy("bucket")
    for shift in range(_SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
        if pending.isEmpty():
            break
        bucketed = sizes.withColumn("boundary", F.shiftright("draw", shift))
        boundaries = scratch.keep(
            lookup_join(bucketed, pending, ["source", "boundary"], "inner")
            .groupBy(
                *_PLAN_COLUMNS,
                remainder,
                F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket")
            )
            .agg(
                F.sum(size).alias("size"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("missing", remainder - F.sum(size).over(bucket_window) + size)
            .filter((remainder > 0) & (remainder <= size))
        )
        has_single_hash = F.col("low") == F.col("high")
        threshold = F.col("low") + (2 * remainder >= size).cast("int")
        resolved.append(
            boundaries.filter(has_single_hash).select(
                *_PLAN_COLUMNS, threshold.alias("threshold")
            )
        )
        pending = boundaries.filter(~has_single_hash).select(
            *_PLAN_COLUMNS, remainder, F.col("bucket").alias("boundary")
        )
    return union_all(*resolved)
