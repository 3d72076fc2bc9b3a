-- A least-squares line through each customer's twelve month-end sizes, and its value in month 15.
WITH dated AS (
    SELECT sizes.customer_id, coalesce(image_size, 0) AS bytes,
        timezone('UTC', created_at) AS created, unnest(range(1, 13)) AS month_number
    FROM image_storage sizes JOIN images USING (asset_id)
    WHERE sizes.customer_id IS NOT NULL AND created_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
), month_ends AS (
    SELECT customer_id, month_number,
        sum(if(created < DATE '2024-06-01' + to_months(month_number::INTEGER), bytes, 0)) AS used
    FROM dated
    GROUP BY ALL
)
SELECT customer_id,
    arg_max(used, month_number)::BIGINT AS current_bytes,
    regr_slope(used, month_number) AS bytes_per_month,
    regr_intercept(used, month_number) + 15 * bytes_per_month AS forecast_bytes
FROM month_ends
GROUP BY customer_id
