"""Sessionize changes so that a space is recalculated once per burst instead of once per change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.times import MICROS_PER_SECOND
from trueup.operators.joins import bloom_prefilter
from trueup.operators.spans import extend_spans
from trueup.operators.totals import ones_column
from trueup.plans.assets import placed
from trueup.sources.schemas import LONG, SPACE_KEY, STORAGE_CHANGES, TIME, Table, struct
from trueup.sources.store import Transaction
from trueup.streaming.deliveries import deduplicate_across_batches
from trueup.streaming.runner import CATCH_UP, TriggerOptions, StreamRun
from trueup.streaming.tables import day_partition, upsert

SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND

TRIGGERS = Table(
    "triggers",
    struct(
        customer_id=LONG,
        space_id=LONG,
        burst_start=TIME,
        burst_end=TIME,
        changes=LONG,
        recalculate_at=TIME,
        first=LONG,
        last=LONG,
    ),
)

# Burst start and end, duplicated as epoch microseconds. Parquet data skipping works on integers,
# but not on Spark's default timestamp encoding.
_BOUND_COLUMNS = ("first", "last")


def _to_triggers(spans: DataFrame) -> DataFrame:
    return spans.select(
        *SPACE_KEY,
        F.timestamp_micros("first").alias("burst_start"),
        F.timestamp_micros("last").alias("burst_end"),
        "changes",
        F.timestamp_micros(F.col("last") + SESSION_GAP_MICROS).alias("recalculate_at"),
        *_BOUND_COLUMNS,
    )


def _find_extendable_spans(bursts: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the spans that ``new_spans`` may extend, skipping days outside the time range."""
    lower_bound, upper_bound = new_spans.agg(
        F.min("first") - SESSION_GAP_MICROS, F.max("last") + SESSION_GAP_MICROS
    ).first()
    candidates = bursts.filter(
        (F.col("last") >= F.lit(lower_bound)) & (F.col("first") <= F.lit(upper_bound))
    )
    return bloom_prefilter(candidates, new_spans, SPACE_KEY).select(*new_spans.columns)


def _apply_batch(draft: Transaction, changes: DataFrame) -> None:
    event_micros = F.unix_micros("changed_at")
    new_spans = deduplicate_across_batches(draft, changes).select(
        *SPACE_KEY,
        event_micros.alias("first"),
        event_micros.alias("last"),
        ones_column("changes"),
    )
    existing_spans = draft.scratch.keep(
        _find_extendable_spans(draft.read_or_empty(TRIGGERS), new_spans)
    )
    spans = extend_spans(
        existing_spans,
        new_spans,
        SPACE_KEY,
        SESSION_GAP_MICROS,
        F.sum("changes").alias("changes"),
    )
    reopened, bursts = map(_to_triggers, spans)
    bursts = draft.scratch.keep(bursts)
    keys = [*SPACE_KEY, "burst_start"]
    draft.write(
        triggers=upsert(
            draft, TRIGGERS.name, day_partition("burst_end"), bursts, keys, reopened
        )
    )


def stream_recalculation_triggers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = CATCH_UP,
) -> DataFrame:
    """Group each space's changes into bursts (sessions) that end after 30 minutes of inactivity.

    Spark's session windows must either drop late rows or emit every session in every batch. Here
    a late change reopens only the adjacent bursts, and may merge two of them.
    """
    run = StreamRun("stream_recalculation_triggers", spark, input_dir, output_dir, pace)
    changes = placed(run.stream(STORAGE_CHANGES)).select(
        "change_id", *SPACE_KEY, "changed_at"
    )
    return (
        run.follow(changes, _apply_batch).read_or_empty(TRIGGERS).drop(*_BOUND_COLUMNS)
    )
