-- What each space would gain and lose if the storage facts were filed by their ids.
WITH misfiled AS (
    FROM image_storage JOIN ${asset_id_keys} USING (asset_id)
    WHERE customer_id IS DISTINCT FROM id_customer_id OR space_id IS DISTINCT FROM id_space_id
), gained AS (
    SELECT id_customer_id AS customer_id, id_space_id AS space_id,
        count(*) AS images, sum(image_size)::BIGINT AS bytes
    FROM misfiled
    GROUP BY id_customer_id, id_space_id
), lost AS (
    SELECT customer_id, space_id, count(*) AS images, sum(image_size)::BIGINT AS bytes
    FROM misfiled
    WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, space_id,
    coalesce(gained.images, 0) AS images_gained, coalesce(gained.bytes, 0) AS bytes_gained,
    coalesce(lost.images, 0) AS images_lost, coalesce(lost.bytes, 0) AS bytes_lost
FROM gained FULL JOIN lost USING (customer_id, space_id)
