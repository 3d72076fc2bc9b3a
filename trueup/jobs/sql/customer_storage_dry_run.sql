-- The drifted, new and emptied spaces. A null stored measure counts as 0 only in a live space.
WITH live AS (SELECT *, 0 AS null_counts_as FROM ${fresh_space_totals})
SELECT stored.customer_id, stored.space_id,
    live.customer_id AS live_customer_id, live.space_id AS live_space_id,
    stored.total_size_of_stored_images AS stored_image_size,
    if(live.space_id IS NULL, 0, live.total_size_of_stored_images) AS live_image_size,
    coalesce(stored_image_size, null_counts_as) - coalesce(live_image_size, 0)
        AS image_size_delta,
    stored.number_of_stored_images AS stored_image_count,
    if(live.space_id IS NULL, 0, live.number_of_stored_images) AS live_image_count,
    coalesce(stored_image_count, null_counts_as) - coalesce(live_image_count, 0)
        AS image_count_delta,
    stored.total_size_of_thumbnails AS stored_thumbnail_size,
    if(live.space_id IS NULL, 0, live.total_size_of_thumbnails) AS live_thumbnail_size,
    coalesce(stored_thumbnail_size, null_counts_as) - coalesce(live_thumbnail_size, 0)
        AS thumbnail_size_delta,
    stored.total_size_of_stored_adjuncts AS stored_adjunct_size,
    if(live.space_id IS NULL, 0, live.total_size_of_stored_adjuncts) AS live_adjunct_size,
    coalesce(stored_adjunct_size, null_counts_as) - coalesce(live_adjunct_size, 0)
        AS adjunct_size_delta,
    stored.number_of_stored_adjuncts AS stored_adjunct_count,
    if(live.space_id IS NULL, 0, live.number_of_stored_adjuncts) AS live_adjunct_count,
    coalesce(stored_adjunct_count, null_counts_as) - coalesce(live_adjunct_count, 0)
        AS adjunct_count_delta
FROM (FROM customer_storage WHERE space_id IS NOT NULL) stored
FULL JOIN live USING (customer_id, space_id)
WHERE image_size_delta <> 0 OR image_count_delta <> 0 OR thumbnail_size_delta <> 0
    OR adjunct_size_delta <> 0 OR adjunct_count_delta <> 0
