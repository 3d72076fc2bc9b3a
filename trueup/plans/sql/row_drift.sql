-- Every stored space row with its size delta, and whether its images or bytes have drifted.
SELECT customer_id, space_id, last_calculated,
    coalesce(stored.total_size_of_stored_images, 0)
        - coalesce(live.total_size_of_stored_images, 0) AS size_delta,
    size_delta <> 0 OR coalesce(stored.number_of_stored_images, 0)
        <> coalesce(live.number_of_stored_images, 0) AS drifted
FROM customer_storage stored LEFT JOIN ${image_storage_totals} live USING (customer_id, space_id)
WHERE space_id IS NOT NULL
