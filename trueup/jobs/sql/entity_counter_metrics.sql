-- The two drift metrics of the counter job.
WITH report AS (FROM ${entity_counter_dry_run}), metrics (metric_name, metric_value) AS (
    SELECT 'SpaceTotalDelta', coalesce(sum(abs(delta)), 0)::BIGINT FROM report
    UNION ALL
    SELECT 'CustomerDeleteMetrics', count(*) FROM report WHERE delta IS NULL
)
SELECT metric_name, 'Count' AS metric_unit, metric_value, 'assets' AS database_name,
    '1.0' AS app_version, 'entity_counter_recalculator' AS recalculator_name
FROM metrics
