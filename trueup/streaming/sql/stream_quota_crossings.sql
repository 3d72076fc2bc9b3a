-- The changes that lift a customer's image bytes above its strictest limit.
WITH limits AS (
    SELECT customer_id, min(max_image_bytes) AS limit_bytes
    FROM customer_storage JOIN storage_policies USING (storage_policy)
    WHERE space_id IS NULL
    GROUP BY customer_id
), opening AS (
    SELECT customer_id, sum(image_size) AS bytes
    FROM image_storage
    WHERE space_id IS NOT NULL
    GROUP BY customer_id
), ledger AS (
    SELECT change_id, customer_id, changed_at, limit_bytes, net_bytes,
        coalesce(opening.bytes, 0)
            + sum(net_bytes) OVER (PARTITION BY customer_id ORDER BY change_id) AS used
    FROM ${change_effects} JOIN limits USING (customer_id) LEFT JOIN opening USING (customer_id)
    WHERE space_id IS NOT NULL
)
SELECT change_id, customer_id, changed_at, limit_bytes,
    (used - net_bytes)::BIGINT AS bytes_before, used::BIGINT AS bytes_after
FROM ledger
WHERE bytes_before <= limit_bytes AND bytes_after > limit_bytes
