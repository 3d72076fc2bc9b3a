-- The images that were not measured within an hour of their creation.
SELECT asset_id, images.customer_id, images.space_id, created_at,
    CASE
        WHEN image_storage.asset_id IS NULL THEN 'no_record'
        WHEN last_checked IS NULL THEN 'no_time'
        ELSE 'late'
    END AS reason
FROM images LEFT JOIN image_storage USING (asset_id)
WHERE created_at IS NOT NULL AND (last_checked <= created_at + INTERVAL 1 HOUR) IS NOT TRUE
