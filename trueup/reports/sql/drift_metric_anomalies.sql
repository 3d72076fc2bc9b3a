-- The values that lie more than five median absolute deviations above their series' median.
WITH points AS (
    SELECT database_name, metric_name, published_at, max(metric_value) AS metric_value
    FROM ${named_metrics}
    GROUP BY ALL
), centres AS (
    SELECT database_name, metric_name, median(metric_value::DOUBLE) AS usual_value
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 14
), norms AS (
    SELECT database_name, metric_name, usual_value,
        median(abs(metric_value - usual_value)) AS usual_spread
    FROM points JOIN centres USING (database_name, metric_name)
    GROUP BY ALL
)
SELECT *, (metric_value - usual_value) / usual_spread AS score
FROM points JOIN norms USING (database_name, metric_name)
WHERE usual_spread > 0 AND score > 5
