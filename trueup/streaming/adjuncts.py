"""Maintain per-space counts of hosted adjuncts from the adjunct stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import all_not_null
from trueup.plans.assets import hosted_adjuncts, placed, unplaced
from trueup.sources.schemas import ADJUNCTS, SPACE_KEY
from trueup.sources.store import Transaction
from trueup.streaming.runner import CATCH_UP, TriggerOptions, StreamRun
from trueup.streaming.tables import hash_partition, upsert


def _apply_batch(draft: Transaction, new_counts: DataFrame) -> None:
    counts = draft.scratch.keep(new_counts)
    quarantined = unplaced(counts).select(
        "unreadable.*", F.col("hosted_adjuncts").alias("copies")
    )
    updates = {
        "counts": (placed(counts).drop("unreadable"), SPACE_KEY),
        "quarantined_adjuncts": (quarantined, ADJUNCTS.columns),
    }
    for name, (df, keys) in updates.items():
        draft.write(
            **{name: upsert(draft, name, hash_partition(draft, *keys), df, keys)}
        )


def stream_hosted_adjuncts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = CATCH_UP,
) -> DataFrame:
    """Count hosted adjuncts per space and quarantine those with a malformed asset ID.

    Malformed rows are grouped by their full contents, so a single aggregation feeds both tables
    and they are committed atomically.
    """
    run = StreamRun("stream_hosted_adjuncts", spark, input_dir, output_dir, pace)
    malformed_record = F.when(~all_not_null(*SPACE_KEY), F.struct(*ADJUNCTS.columns))
    counts = (
        hosted_adjuncts(run.stream(ADJUNCTS))
        .groupBy(*SPACE_KEY, malformed_record.alias("unreadable"))
        .agg(
            F.count("*").alias("hosted_adjuncts"),
            F.max("created_at").alias("newest_created_at"),
        )
    )
    return run.follow(counts, _apply_batch, "update").read("counts")
