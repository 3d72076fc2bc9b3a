-- The counter table after recounting the spaces and summing them per customer.
WITH recounted AS (FROM ${entity_counters_upserted}), sums AS (
    SELECT customer_id AS counted_customer_id, sum(next_value)::BIGINT AS total
    FROM recounted
    WHERE counter_type = 'space-images'
    GROUP BY ALL
)
SELECT counter_type, counter_scope, customer_id, next_value
FROM recounted
WHERE counter_type <> 'customer-images'
UNION ALL
SELECT counter_type, counter_scope, customer_id,
    if(sums.counted_customer_id IS NULL, next_value, total)
FROM ${customer_counters} LEFT JOIN sums USING (counted_customer_id)
