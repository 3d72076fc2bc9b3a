-- The total rows that exceed their policy by the stored totals, the true ones, or both.
WITH live AS (
    SELECT customer_id, count(*) AS images, sum(image_size)::BIGINT AS bytes
    FROM image_storage
    WHERE space_id IS NOT NULL
    GROUP BY customer_id
), checked AS (
    SELECT customer_id, storage_policy,
        coalesce(number_of_stored_images, 0) AS stored_images,
        coalesce(total_size_of_stored_images, 0) AS stored_bytes,
        coalesce(live.images, 0) AS live_images,
        coalesce(live.bytes, 0) AS live_bytes,
        (stored_images > max_images OR stored_bytes > max_image_bytes) IS TRUE AS stored_over,
        (live_images > max_images OR live_bytes > max_image_bytes) IS TRUE AS live_over
    FROM customer_storage
    JOIN storage_policies USING (storage_policy)
    LEFT JOIN live USING (customer_id)
    WHERE space_id IS NULL
)
SELECT * EXCLUDE (stored_over, live_over),
    if(live_over, if(stored_over, 'over', 'undetected'), 'wrongly_blocked') AS verdict
FROM checked
WHERE stored_over OR live_over
