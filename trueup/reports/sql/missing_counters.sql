-- The spaces and customers that have images but no counter.
SELECT 'space-images' AS counter_type, customer_id, space_id, count(*) AS live_count
FROM images
ANTI JOIN entity_counters counter
    ON counter.counter_type = 'space-images'
    AND counter.customer_id = images.customer_id
    AND counter.counter_scope = CAST(space_id AS VARCHAR)
WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'customer-images', customer_id, NULL, count(*)
FROM images ANTI JOIN ${customer_counters} ON counted_customer_id = images.customer_id
WHERE customer_id IS NOT NULL
GROUP BY ALL
