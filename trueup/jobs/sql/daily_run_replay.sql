-- The drift of every night, from a full copy of the facts as they stood on that night.
WITH changes AS (FROM ${change_effects}), nights AS (
    SELECT change_date AS run_date, lead(change_date) OVER (ORDER BY change_date) AS next_date
    FROM (SELECT DISTINCT change_date FROM changes)
), history AS (
    SELECT asset_id, customer_id, space_id, image_size, 'copy' AS change_type,
        NULL AS change_id, DATE '-infinity' AS change_date
    FROM image_storage
    UNION ALL
    SELECT asset_id, customer_id, space_id, new_sizes.image_size, change_type,
        change_id, change_date
    FROM changes
), facts AS (
    FROM nights JOIN history ON change_date <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, asset_id ORDER BY change_id DESC NULLS LAST
    ) = 1
), live AS (
    SELECT run_date, next_date, customer_id, space_id, count(*) AS images, sum(image_size) AS bytes
    FROM facts
    WHERE change_type <> 'delete' AND customer_id IS NOT NULL AND space_id IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT next_date AS run_date, customer_id, space_id, images, bytes FROM live
    UNION ALL
    SELECT (SELECT min(run_date) FROM nights), customer_id, space_id,
        sum(number_of_stored_images), sum(total_size_of_stored_images)
    FROM customer_storage
    WHERE space_id IS NOT NULL
    GROUP BY customer_id, space_id
), spaces AS (
    SELECT run_date, live.images,
        abs(coalesce(live.images, 0) - coalesce(stored.images, 0)) AS count_drift,
        abs(coalesce(live.bytes, 0) - coalesce(stored.bytes, 0)) AS size_drift
    FROM live FULL JOIN stored USING (run_date, customer_id, space_id)
)
SELECT run_date,
    count(images) AS live_spaces,
    count(*) FILTER (count_drift > 0 OR size_drift > 0) AS changed_spaces,
    coalesce(sum(count_drift), 0)::BIGINT AS image_count_drift,
    coalesce(sum(size_drift), 0)::BIGINT AS image_size_drift
FROM nights LEFT JOIN spaces USING (run_date)
GROUP BY run_date
ORDER BY run_date
