"""Aggregate storage changes by customer and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.times import SECONDS_PER_HOUR, seconds_between, utc_hour
from trueup.operators.totals import sum_by_key
from trueup.plans.feed import is_change_type, net_effect
from trueup.sources.schemas import LONG, STORAGE_CHANGES, TIME, Table, struct
from trueup.sources.store import Transaction
from trueup.streaming.deliveries import deduplicate_across_batches
from trueup.streaming.runner import CATCH_UP, TriggerOptions, StreamRun
from trueup.streaming.tables import AffectedPartitions, day_partition

HOURS = Table(
    "hours",
    struct(
        customer_id=LONG,
        hour_start=TIME,
        inserts=LONG,
        updates=LONG,
        deletes=LONG,
        net_bytes=LONG,
        late_changes=LONG,
    ),
)

_HOURLY_KEY = ("customer_id", "hour_start")


def _apply_batch(draft: Transaction, changes: DataFrame) -> None:
    new_changes = deduplicate_across_batches(draft, changes).drop("changed_at")
    affected = AffectedPartitions.of(
        draft, HOURS, day_partition("hour_start"), new_changes
    )
    draft.write(
        hours=affected.replaced_by(sum_by_key(_HOURLY_KEY, affected.rows, new_changes))
    )


def stream_hourly_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = CATCH_UP,
) -> DataFrame:
    """Aggregate change counts and net bytes by customer and event-time hour (UTC).

    A change that arrives more than an hour after its event time still counts toward its original
    hour. It is also counted as late, which indicates how far the streamed totals lag.
    """
    run = StreamRun("stream_hourly_changes", spark, input_dir, output_dir, pace)
    count_conditions = {
        "inserts": is_change_type("insert"),
        "updates": is_change_type("update"),
        "deletes": is_change_type("delete"),
        "late_changes": seconds_between("changed_at", "received_at") > SECONDS_PER_HOUR,
    }
    changes = (
        run.stream(STORAGE_CHANGES)
        .filter(F.isnotnull("customer_id"))
        .select(
            "change_id",
            "changed_at",
            "customer_id",
            utc_hour("changed_at").alias("hour_start"),
            net_effect("image_size").alias("net_bytes"),
            *(
                condition.cast("int").alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    return run.follow(changes, _apply_batch).read_or_empty(HOURS)
