-- Hosted adjuncts per space that their asset id names.
SELECT id_customer_id AS customer_id, id_space_id AS space_id, count(*) AS hosted_adjuncts
FROM adjuncts JOIN ${asset_id_keys} USING (asset_id)
WHERE origin_url <> ''
GROUP BY ALL
