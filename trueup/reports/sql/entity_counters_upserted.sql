-- The counter table with a true counter for every space that has images.
WITH live AS (
    SELECT 'space-images' AS counter_type, CAST(space_id AS VARCHAR) AS counter_scope,
        customer_id, count(*) AS next_value
    FROM images
    WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
    GROUP BY ALL
)
FROM live
UNION ALL BY NAME
FROM entity_counters ANTI JOIN live USING (counter_type, counter_scope, customer_id)
