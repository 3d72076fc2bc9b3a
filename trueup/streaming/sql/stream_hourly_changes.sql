-- Each customer's changes by the UTC hour in which they happened.
SELECT customer_id,
    timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS hour_start,
    count(*) FILTER (change_type = 'insert') AS inserts,
    count(*) FILTER (change_type = 'update') AS updates,
    count(*) FILTER (change_type = 'delete') AS deletes,
    sum(net_bytes)::BIGINT AS net_bytes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_changes
FROM ${change_effects}
WHERE customer_id IS NOT NULL
GROUP BY ALL
