WITH hosted AS (
    SELECT asset_id, sum(adjunct_size)::BIGINT AS bytes
    FROM (SELECT DISTINCT * FROM adjuncts WHERE origin_url <> '')
    GROUP BY asset_id
)
SELECT
    asset_id,
    if(i.customer_id IS NULL OR i.space_id IS NULL, s.customer_id, i.customer_id) AS customer_id,
    if(i.customer_id IS NULL OR i.space_id IS NULL, s.space_id, i.space_id) AS space_id,
    image_size,
    thumbnail_size,
    if(s.adjunct_size IS NULL, nullif(bytes, 0), coalesce(bytes, 0)) AS adjunct_size,
    last_checked
FROM image_storage s
JOIN images i USING (asset_id)
LEFT JOIN hosted USING (asset_id)
