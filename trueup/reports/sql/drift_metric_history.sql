-- Each metric of each database by day, with its seven-day average.
WITH points AS (
    SELECT database_name, metric_name, metric_date, published_at, max(metric_value) AS metric_value
    FROM ${named_metrics}
    GROUP BY ALL
), days AS (
    SELECT database_name, metric_name, metric_date,
        count(*) AS data_points,
        max(metric_value) AS max_value,
        arg_max(metric_value, published_at) AS latest_value
    FROM points
    GROUP BY ALL
)
SELECT *,
    avg(max_value) OVER (
        PARTITION BY database_name, metric_name ORDER BY metric_date RANGE INTERVAL 6 DAYS PRECEDING
    ) AS week_average
FROM days
