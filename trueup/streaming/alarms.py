"""Raise alarms on recurring drift, which indicates an unresolved root cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions.times import utc_date
from trueup.operators.spans import merge_spans
from trueup.plans.series import SERIES, with_database_name
from trueup.sources.schemas import DATE, LONG, PUBLISHED_METRICS, TEXT, Table, struct
from trueup.sources.store import Transaction
from trueup.streaming.runner import CATCH_UP, TriggerOptions, StreamRun
from trueup.streaming.tables import AffectedPartitions, hash_partition

DAYS_TO_ALARM = 3

ALARMS = Table(
    "alarms",
    struct(
        database_name=TEXT,
        metric_name=TEXT,
        first_date=DATE,
        last_date=DATE,
        alarm_date=DATE,
        peak_value=LONG,
    ),
)

# Retain all streaks, because late data can merge two that were each too short to raise an alarm.
STREAKS = Table("streaks", ALARMS.schema)


def _to_spans(streaks: DataFrame) -> DataFrame:
    first_day = F.unix_date("first_date")
    last_day = F.unix_date("last_date")
    return streaks.select(
        *SERIES, first_day.alias("first"), last_day.alias("last"), "peak_value"
    )


def _to_streaks(spans: DataFrame) -> DataFrame:
    first_date = F.date_from_unix_date("first")
    return spans.select(
        *SERIES,
        first_date.alias("first_date"),
        F.date_from_unix_date("last").alias("last_date"),
        F.date_add(first_date, DAYS_TO_ALARM - 1).alias("alarm_date"),
        "peak_value",
    )


def _apply_batch(draft: Transaction, breaches: DataFrame) -> None:
    peak_value = F.max("peak_value").alias("peak_value")
    new_spans = draft.scratch.keep(merge_spans(breaches, SERIES, 1, peak_value))
    affected = AffectedPartitions.of(
        draft, STREAKS, hash_partition(draft, *SERIES), new_spans
    )
    spans = new_spans.unionByName(_to_spans(affected.rows))
    streaks = draft.scratch.keep(_to_streaks(merge_spans(spans, SERIES, 1, peak_value)))
    alarms = streaks.filter(F.col("alarm_date") <= F.col("last_date"))
    draft.write(
        streaks=affected.replaced_by(streaks), alarms=affected.replaced_by(alarms)
    )


def stream_drift_alarms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = CATCH_UP,
    threshold: int = 0,
) -> DataFrame:
    """Emit one alarm per streak of three or more days on which a metric exceeded ``threshold``.

    An alarm is extended while its streak continues. A day without data ends the streak, unless
    that day's data arrives later.
    """
    run = StreamRun("stream_drift_alarms", spark, input_dir, output_dir, pace)
    day = F.unix_date(utc_date("published_at"))
    value = F.col("metric_value")
    breaches = (
        with_database_name(run.stream(PUBLISHED_METRICS))
        .filter(value > threshold)
        .select(
            *SERIES, day.alias("first"), day.alias("last"), value.alias("peak_value")
        )
    )
    return run.follow(breaches, _apply_batch).read_or_empty(ALARMS)
