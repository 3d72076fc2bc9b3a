-- The customer and the space that each readable asset id names.
WITH ids AS (
    SELECT asset_id FROM adjuncts
    UNION SELECT asset_id FROM images
    UNION SELECT asset_id FROM image_storage
), parts AS (
    SELECT asset_id, regexp_extract(
        asset_id || '/',
        '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*/[[:space:]]*([+-]?[0-9]+)[[:space:]]*/',
        ['customer', 'space']
    ) AS part
    FROM ids
)
SELECT asset_id,
    TRY_CAST(part.customer AS BIGINT) AS id_customer_id,
    TRY_CAST(part.space AS BIGINT) AS id_space_id
FROM parts
WHERE id_customer_id IS NOT NULL AND id_space_id IS NOT NULL
