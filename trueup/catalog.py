"""Registry of all jobs, simulations, reports and streams, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from trueup.jobs import (
    cleanup,
    export,
    reconciliation,
    repair,
    schedule,
    total_rows,
    validation,
)
from trueup.jobs import counters as counter_jobs
from trueup.jobs import feed as feed_jobs
from trueup.jobs import storage as storage_jobs
from trueup.jobs.recovery import restart_after_stop
from trueup.jobs.replay import daily_run_replay
from trueup.models import drift_risk, growth, missing_sizes
from trueup.reports import (
    backup,
    consistency,
    counter_steps,
    counters,
    drift,
    feed,
    misfiled,
    monitoring,
    quotas,
    sampling,
    sketches,
    storage,
    storage_steps,
)
from trueup.streaming import (
    adjuncts,
    alarms,
    hourly,
    mirror,
    totals,
    triggers,
    unmeasured,
)
from trueup.streaming.counters import stream_entity_counters
from trueup.streaming.quotas import stream_quota_crossings


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


# Called with a SparkSession, an input directory, an output directory and ``Options``.
JOBS = _index_by_name(
    schedule.scheduled_run,
    counter_jobs.entity_counter_recalculation,
    counter_jobs.entity_counter_dry_run,
    counter_jobs.entity_counter_metrics,
    counter_jobs.customer_counter_drift,
    counter_jobs.counter_change_set,
    counter_jobs.entity_counters_rebuild,
    cleanup.stale_counter_cleanup,
    cleanup.space_counters_deleted,
    cleanup.recalculate_then_cleanup,
    storage_jobs.customer_storage_recalculation,
    storage_jobs.customer_storage_dry_run,
    storage_jobs.customer_storage_metrics,
    storage_jobs.storage_change_set,
    storage_jobs.customer_storage_rebuild,
    storage_jobs.hosted_adjunct_counts,
    total_rows.total_row_repair,
    feed_jobs.storage_changes_merge,
    feed_jobs.touched_spaces_recalculation,
    repair.storage_facts_repair,
    export.storage_export_load,
    validation.input_validation_report,
    reconciliation.order_totals_reconciliation,
    drift_risk.drift_risk_model,
    missing_sizes.missing_size_estimates,
)

# Called with a SparkSession and input and output directories. Production tables are not modified.
SIMULATIONS = _index_by_name(restart_after_stop, daily_run_replay)

# Called with a SparkSession and an input directory.
REPORTS = _index_by_name(
    counter_steps.space_image_counts,
    counter_steps.entity_counter_drift,
    counter_steps.entity_counters_upserted,
    counter_steps.customer_image_rollup,
    counter_steps.customer_counter_deletion_candidates,
    counter_steps.space_counter_deletion_candidates,
    counter_steps.customer_counters_pruned,
    counter_steps.space_counters_pruned,
    storage_steps.image_storage_totals,
    storage_steps.fresh_space_totals,
    storage_steps.customer_storage_drift,
    storage_steps.customer_storage_upserted,
    storage_steps.emptied_spaces,
    storage_steps.emptied_space_deltas,
    storage_steps.customer_storage_zeroed,
    storage_steps.space_changes,
    storage_steps.customer_storage_reconciled,
    counters.missing_counters,
    counters.unrepaired_counter_drift,
    storage.storage_policy_resets,
    storage.customer_rollup_totals,
    storage.customer_total_drift,
    drift.drift_by_customer,
    drift.top_drifted_spaces,
    drift.drift_signatures,
    drift.drift_by_calculation_age,
    quotas.quota_verdicts,
    consistency.counter_storage_crosscheck,
    consistency.asset_storage_mismatches,
    consistency.orphan_adjuncts,
    consistency.adjunct_size_mismatches,
    misfiled.misfiled_assets,
    misfiled.misfiled_space_totals,
    backup.backup_comparison,
    feed.change_feed_gaps,
    feed.change_feed_lag,
    feed.daily_storage_usage,
    monitoring.drift_metric_history,
    monitoring.missed_scheduled_runs,
    monitoring.drift_metric_anomalies,
    sketches.approx_size_percentiles,
    sketches.approx_touched_spaces,
    sketches.approx_busiest_spaces,
    sketches.space_fingerprint_check,
    sampling.sampled_drift_estimate,
    growth.storage_growth_forecast,
)

# Called with a SparkSession, an input directory, an output directory and ``TriggerOptions``.
STREAMS = _index_by_name(
    stream_entity_counters,
    adjuncts.stream_hosted_adjuncts,
    totals.stream_storage_totals,
    mirror.stream_storage_mirror,
    hourly.stream_hourly_changes,
    triggers.stream_recalculation_triggers,
    unmeasured.stream_unmeasured_images,
    stream_quota_crossings,
    alarms.stream_drift_alarms,
)

ALL_ENTRIES = JOBS | SIMULATIONS | REPORTS | STREAMS
