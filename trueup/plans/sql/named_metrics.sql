-- The published metrics that name their database, with that name, their job and their UTC date.
SELECT metric_name, metric_value, published_at,
    [d.dimension_value FOR d IN dimensions IF d.dimension_name = 'DATABASE_NAME'][1]
        AS database_name,
    [d.dimension_value FOR d IN dimensions IF d.dimension_name = 'RECALCULATOR_NAME'][1]
        AS job_name,
    CAST(timezone('UTC', published_at) AS DATE) AS metric_date
FROM published_metrics
WHERE database_name IS NOT NULL
