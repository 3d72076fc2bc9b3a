-- A counter table whose space and customer counters come from the images alone.
WITH placed AS (FROM images WHERE customer_id IS NOT NULL AND space_id IS NOT NULL)
SELECT counter_type, counter_scope, customer_id, next_value
FROM entity_counters
WHERE counter_type NOT IN ('space-images', 'customer-images')
UNION ALL
SELECT 'space-images', CAST(space_id AS VARCHAR), customer_id, count(*) FROM placed GROUP BY ALL
UNION ALL
SELECT 'customer-images', CAST(customer_id AS VARCHAR), 0, count(*) FROM placed GROUP BY ALL
