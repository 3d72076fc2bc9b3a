-- Hosted adjuncts per space, once all have arrived.
SELECT id_customer_id AS customer_id, id_space_id AS space_id,
    count(*) AS hosted_adjuncts, max(created_at) AS newest_created_at
FROM adjuncts JOIN ${asset_id_keys} USING (asset_id)
WHERE origin_url <> ''
GROUP BY ALL
