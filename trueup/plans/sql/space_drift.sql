-- Stored against live images and bytes for every space, with repeated stored rows added up.
WITH stored AS (
    SELECT customer_id, space_id,
        sum(number_of_stored_images) AS images, sum(total_size_of_stored_images) AS bytes
    FROM customer_storage
    WHERE space_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, space_id,
    coalesce(stored.bytes, 0)::BIGINT AS stored_bytes,
    coalesce(live.total_size_of_stored_images, 0) AS live_bytes,
    stored_bytes - live_bytes AS size_delta,
    coalesce(stored.images, 0) - coalesce(live.number_of_stored_images, 0) AS count_delta
FROM stored FULL JOIN ${image_storage_totals} live USING (customer_id, space_id)
