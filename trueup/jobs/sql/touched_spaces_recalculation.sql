-- The current measures of the spaces that a change names or took an asset from.
WITH touched AS (
    SELECT customer_id, space_id FROM storage_changes
    UNION
    SELECT customer_id, space_id FROM image_storage SEMI JOIN storage_changes USING (asset_id)
)
SELECT customer_id, space_id,
    count(asset_id) AS number_of_stored_images,
    if(count(asset_id) = 0, 0, sum(image_size))::BIGINT AS total_size_of_stored_images,
    if(count(asset_id) = 0, 0, sum(thumbnail_size))::BIGINT AS total_size_of_thumbnails,
    if(count(asset_id) = 0, 0, sum(adjunct_size))::BIGINT AS total_size_of_stored_adjuncts,
    EXISTS (
        FROM customer_storage stored
        WHERE stored.customer_id = touched.customer_id AND stored.space_id = touched.space_id
    ) AS had_stored_row
FROM touched LEFT JOIN ${storage_changes_merge} USING (customer_id, space_id)
WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
GROUP BY touched.customer_id, touched.space_id
