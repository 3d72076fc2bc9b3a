-- How late and how often the changes of each day arrived.
WITH deliveries AS (
    SELECT change_id, received_at,
        CAST(timezone('UTC', changed_at) AS DATE) AS change_date,
        (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS lag_seconds
    FROM storage_changes
)
SELECT change_date,
    count(DISTINCT change_id) AS changes,
    count(*) - changes AS repeated_deliveries,
    count(DISTINCT change_id) FILTER (lag_seconds > 3600) AS over_an_hour_late,
    count(DISTINCT change_id) FILTER (lag_seconds > 86400) AS over_a_day_late,
    max(lag_seconds) AS max_lag_seconds,
    max(received_at) AS complete_at
FROM deliveries
GROUP BY change_date
