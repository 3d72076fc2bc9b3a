-- Each customer's net changes and closing balance on every day of the feed.
WITH changes AS (
    FROM ${change_effects} WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
), entries AS (
    SELECT customer_id, change_date, sum(net_images) AS images, sum(net_bytes) AS bytes
    FROM changes
    GROUP BY ALL
    UNION ALL
    SELECT customer_id, DATE '-infinity', count(*), coalesce(sum(image_size), 0)
    FROM image_storage
    WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
    GROUP BY ALL
), dated AS (
    SELECT *, unnest((SELECT list(DISTINCT change_date) FROM changes)) AS usage_date FROM entries
)
SELECT customer_id, usage_date,
    sum(if(change_date = usage_date, images, 0))::BIGINT AS net_images,
    sum(if(change_date = usage_date, bytes, 0))::BIGINT AS net_bytes,
    sum(if(change_date <= usage_date, images, 0))::BIGINT AS closing_images,
    sum(if(change_date <= usage_date, bytes, 0))::BIGINT AS closing_bytes
FROM dated
GROUP BY ALL
