-- The stretches of days on which a job that had run before published nothing.
WITH runs AS (
    SELECT DISTINCT database_name, job_name, metric_date
    FROM ${named_metrics}
    WHERE job_name IS NOT NULL
), periods AS (
    SELECT database_name, job_name,
        min(metric_date) AS first_date, (SELECT max(metric_date) FROM runs) AS latest_date
    FROM runs
    GROUP BY database_name, job_name
), expected AS (
    SELECT *, unnest(generate_series(first_date, latest_date, INTERVAL 1 DAY))::DATE AS metric_date
    FROM periods
), missed AS (
    SELECT *,
        metric_date - row_number() OVER (
            PARTITION BY database_name, job_name ORDER BY metric_date
        )::INTEGER AS stretch
    FROM expected ANTI JOIN runs USING (database_name, job_name, metric_date)
)
SELECT database_name, job_name,
    min(metric_date) AS first_missed,
    max(metric_date) AS last_missed,
    count(*)::INTEGER AS missed_days,
    bool_or(metric_date = latest_date) AS still_missing
FROM missed
GROUP BY database_name, job_name, stretch
