-- The fact rows whose keys are null or are not those that their id names.
WITH facts AS (
    SELECT 'images' AS table_name, asset_id, customer_id, space_id FROM images
    UNION ALL
    SELECT 'image_storage', asset_id, customer_id, space_id FROM image_storage
)
SELECT table_name, asset_id,
    CASE
        WHEN id_space_id IS NULL THEN 'unreadable_id'
        WHEN customer_id IS NULL OR space_id IS NULL THEN 'null_key'
        WHEN customer_id <> id_customer_id OR space_id <> id_space_id THEN 'key_differs'
    END AS problem,
    customer_id, space_id, id_customer_id, id_space_id
FROM facts LEFT JOIN ${asset_id_keys} USING (asset_id)
WHERE problem IS NOT NULL
