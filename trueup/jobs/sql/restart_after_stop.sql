-- The metrics of a first run, and of a second that finds only the counters without images.
WITH first_run AS (FROM ${entity_counter_metrics} UNION ALL FROM ${customer_storage_metrics})
SELECT 1 AS run_number, metric_name, metric_value FROM first_run
UNION ALL
SELECT 2, metric_name, if(
    metric_name = 'CustomerDeleteMetrics',
    (SELECT count(*) FROM ${entity_counter_dry_run} WHERE live_count IS NULL),
    0
)
FROM first_run
