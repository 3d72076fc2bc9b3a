-- The spaces whose four image counts are not all equal.
WITH counters AS (
    SELECT customer_id, TRY_CAST(counter_scope AS BIGINT) AS space_id, next_value
    FROM entity_counters
    WHERE counter_type = 'space-images' AND CAST(space_id AS VARCHAR) = counter_scope
), stored AS (
    SELECT customer_id, space_id, sum(number_of_stored_images)::BIGINT AS images
    FROM customer_storage
    GROUP BY ALL
)
SELECT customer_id, space_id,
    coalesce(image_count, 0) AS image_rows,
    coalesce(number_of_stored_images, 0) AS storage_rows,
    coalesce(next_value, 0) AS counter_value,
    coalesce(stored.images, 0) AS stored_images,
    image_rows = storage_rows AS facts_agree
FROM ${space_image_counts}
FULL JOIN ${image_storage_totals} USING (customer_id, space_id)
FULL JOIN counters USING (customer_id, space_id)
FULL JOIN stored USING (customer_id, space_id)
WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
    AND list_unique([image_rows, storage_rows, counter_value, stored_images]) > 1
