"""Maintain image counters from the image stream.

Each customer counter stores the sum of that customer's space counters alongside its own value.
Batches apply deltas to that sum, which avoids reading the customer's other spaces.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.logic import delta
from trueup.operators.joins import lookup_join
from trueup.operators.totals import union_all
from trueup.plans import counters as plan
from trueup.plans.assets import placed
from trueup.plans.counters import COUNTED_CUSTOMER_ID
from trueup.sources.parts import PartitionOverwrite
from trueup.sources.schemas import ENTITY_COUNTERS, IMAGES
from trueup.sources.store import Transaction
from trueup.streaming.runner import CATCH_UP, TriggerOptions, StreamRun
from trueup.streaming.tables import AffectedPartitions, hash_partition

_SUM_COLUMN = "space_counter_sum"

# Partition for counters that the image stream never updates.
_STATIC_PARTITION = -1


def _counter_partition(draft: Transaction) -> Column:
    return (
        F.when(plan.is_space_counter(), hash_partition(draft, *plan.SPACE_COUNTER_KEY))
        .when(
            F.isnotnull(COUNTED_CUSTOMER_ID), hash_partition(draft, COUNTED_CUSTOMER_ID)
        )
        .otherwise(_STATIC_PARTITION)
    )


def _aggregate_by_customer(space_counters: DataFrame, agg_expr: Column) -> DataFrame:
    return space_counters.groupBy(F.col("customer_id").alias(COUNTED_CUSTOMER_ID)).agg(
        agg_expr
    )


def _open(draft: Transaction, counters: DataFrame) -> None:
    sums = _aggregate_by_customer(
        counters.filter(plan.is_space_counter()), F.sum("next_value").alias(_SUM_COLUMN)
    )
    customer_counters = lookup_join(
        plan.customer_counters(counters), sums, [COUNTED_CUSTOMER_ID]
    )
    initial_counters = union_all(
        counters.filter(~plan.is_customer_counter()), customer_counters
    )
    draft.write(
        entity_counters=PartitionOverwrite(initial_counters, _counter_partition(draft))
    )


def _apply_batch(draft: Transaction, new_counts: DataFrame) -> None:
    counts = draft.scratch.keep(new_counts)
    counter_keys = union_all(
        plan.live_space_counters(counts),
        counts.selectExpr(f"customer_id AS {COUNTED_CUSTOMER_ID}"),
    )
    affected = AffectedPartitions.of(
        draft, ENTITY_COUNTERS, _counter_partition(draft), counter_keys
    )
    space_counters = plan.recount_spaces(affected.rows, counts)
    is_updated = F.isnotnull("live_count")
    count_delta = F.sum(
        F.when(is_updated, delta("live_count", "stored_next_value"))
    ).alias("move")
    new_sum = F.zeroifnull(_SUM_COLUMN) + F.col("move")
    customer_counters = affected.rows.filter(plan.is_customer_counter())
    customer_counters = lookup_join(
        customer_counters,
        _aggregate_by_customer(space_counters, count_delta),
        [COUNTED_CUSTOMER_ID],
    ).withColumns(
        {name: F.coalesce(new_sum, name) for name in ("next_value", _SUM_COLUMN)}
    )
    draft.write(
        entity_counters=affected.replaced_by(
            union_all(space_counters, customer_counters)
        )
    )


def stream_entity_counters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = CATCH_UP,
) -> DataFrame:
    """Set each space counter to its streamed image count and roll up the totals by customer.

    Running counts are held in Spark's state store. Each batch rewrites only the affected
    partitions, and spaces that never appear in the stream keep their stored counter values.
    """
    run = StreamRun("stream_entity_counters", spark, input_dir, output_dir, pace)
    counts = plan.count_images(placed(run.stream(IMAGES)))
    run.start_from(_open, ENTITY_COUNTERS)
    return plan.to_counters_table(
        run.follow(counts, _apply_batch, "update").read(ENTITY_COUNTERS.name)
    )
