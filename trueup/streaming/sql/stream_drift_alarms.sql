-- The streaks of three or more days on which a metric was above zero.
WITH days AS (
    SELECT database_name, metric_name, metric_date, max(metric_value) AS peak
    FROM ${named_metrics}
    GROUP BY ALL
    HAVING peak > 0
), numbered AS (
    SELECT *,
        metric_date - row_number() OVER (
            PARTITION BY database_name, metric_name ORDER BY metric_date
        )::INTEGER AS streak
    FROM days
)
SELECT database_name, metric_name,
    min(metric_date) AS first_date,
    max(metric_date) AS last_date,
    min(metric_date) + 2 AS alarm_date,
    max(peak) AS peak_value
FROM numbered
GROUP BY database_name, metric_name, streak
HAVING count(*) >= 3
