-- The assets whose recorded adjunct bytes differ from those of their distinct hosted adjuncts.
SELECT asset_id, customer_id, space_id,
    count(origin_url) AS hosted_adjuncts,
    image_storage.adjunct_size AS recorded_size,
    coalesce(sum(hosted.adjunct_size), 0)::BIGINT AS live_size,
    coalesce(recorded_size, 0) - live_size AS delta
FROM image_storage
LEFT JOIN (SELECT DISTINCT * FROM adjuncts WHERE origin_url <> '') hosted USING (asset_id)
GROUP BY asset_id, customer_id, space_id, recorded_size
HAVING delta <> 0
