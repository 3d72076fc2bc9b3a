-- The wrong total rows, and the customers with assets that have no total row.
WITH live AS (
    SELECT customer_id, sum(COLUMNS('^(number|total_size)_of_'))::BIGINT
    FROM ${fresh_space_totals}
    GROUP BY customer_id
)
SELECT customer_id,
    stored.customer_id IS NOT NULL AS has_total_row,
    coalesce(stored.total_size_of_stored_images, 0)
        - coalesce(live.total_size_of_stored_images, 0) AS image_size_delta,
    coalesce(stored.number_of_stored_images, 0)
        - coalesce(live.number_of_stored_images, 0) AS image_count_delta,
    coalesce(stored.total_size_of_thumbnails, 0)
        - coalesce(live.total_size_of_thumbnails, 0) AS thumbnail_size_delta,
    coalesce(stored.total_size_of_stored_adjuncts, 0)
        - coalesce(live.total_size_of_stored_adjuncts, 0) AS adjunct_size_delta,
    coalesce(stored.number_of_stored_adjuncts, 0)
        - coalesce(live.number_of_stored_adjuncts, 0) AS adjunct_count_delta
FROM (FROM customer_storage WHERE space_id IS NULL) stored FULL JOIN live USING (customer_id)
WHERE NOT has_total_row
    OR image_size_delta <> 0 OR image_count_delta <> 0 OR thumbnail_size_delta <> 0
    OR adjunct_size_delta <> 0 OR adjunct_count_delta <> 0
