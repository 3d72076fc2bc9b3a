-- The assets that only one fact table has, or that the two file under different spaces.
SELECT asset_id,
    CASE
        WHEN sizes.asset_id IS NULL THEN 'no_storage'
        WHEN images.asset_id IS NULL THEN 'no_image'
        ELSE 'key_differs'
    END AS problem,
    images.customer_id AS image_customer_id, images.space_id AS image_space_id,
    sizes.customer_id AS storage_customer_id, sizes.space_id AS storage_space_id,
    image_size
FROM images FULL JOIN image_storage sizes USING (asset_id)
WHERE problem <> 'key_differs'
    OR images.customer_id IS DISTINCT FROM sizes.customer_id
    OR images.space_id IS DISTINCT FROM sizes.space_id
