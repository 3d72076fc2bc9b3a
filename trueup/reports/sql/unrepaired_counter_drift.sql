-- The readable customer counters that differ from their images even after a recalculation.
WITH recalculated AS (FROM ${entity_counter_recalculation}), live AS (
    SELECT customer_id AS counted_customer_id,
        count(*) AS images, count(*) FILTER (space_id IS NULL) AS spaceless
    FROM images
    GROUP BY ALL
), imageless AS (
    SELECT customer_id AS counted_customer_id, sum(next_value)::BIGINT AS surplus
    FROM ${entity_counter_dry_run}
    WHERE live_count IS NULL
    GROUP BY ALL
)
SELECT counter_scope, customer_id, counted_customer_id,
    recalculated.next_value AS recalculated_value,
    coalesce(live.images, 0) AS live_count,
    coalesce(surplus, 0) AS imageless_value,
    coalesce(spaceless, 0) AS spaceless_images,
    counted_customer_id IN (
        SELECT customer_id FROM recalculated WHERE counter_type = 'space-images'
    ) AS is_rolled_up
FROM ${customer_counters}
JOIN recalculated USING (counter_type, counter_scope, customer_id)
LEFT JOIN live USING (counted_customer_id)
LEFT JOIN imageless USING (counted_customer_id)
WHERE counted_customer_id IS NOT NULL AND recalculated_value IS DISTINCT FROM live_count
