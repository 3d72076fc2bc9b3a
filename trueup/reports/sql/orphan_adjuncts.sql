-- The asset ids that have hosted adjuncts but no image.
WITH orphans AS (
    SELECT asset_id, count(*) AS hosted_adjuncts, sum(adjunct_size)::BIGINT AS hosted_bytes
    FROM adjuncts ANTI JOIN images USING (asset_id)
    WHERE origin_url <> '' AND asset_id IS NOT NULL
    GROUP BY asset_id
)
SELECT orphans.*,
    EXISTS (FROM image_storage WHERE customer_id = id_customer_id AND space_id = id_space_id)
        AS still_counted
FROM orphans LEFT JOIN ${asset_id_keys} USING (asset_id)
