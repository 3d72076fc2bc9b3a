-- The stored space counters that differ from their images, or have none.
SELECT stored.customer_id, counter_scope, space_id, image_count AS live_count, next_value,
    image_count - next_value AS delta
FROM entity_counters stored
LEFT JOIN ${space_image_counts} live
    ON live.customer_id = stored.customer_id AND CAST(space_id AS VARCHAR) = counter_scope
WHERE counter_type = 'space-images' AND delta IS DISTINCT FROM 0
