-- The totals table after a recalculation, with what was done to each row.
WITH spaces AS (
    SELECT customer_id, space_id, stored AS old_row,
        CASE
            WHEN live.customer_id IS NULL THEN 'zero'
            WHEN stored.customer_id IS NULL THEN 'insert'
            ELSE 'update'
        END AS write_type,
        if(write_type = 'zero', stored.storage_policy, 'default') AS policy,
        if(write_type = 'zero', 0, live.number_of_stored_images) AS images,
        if(write_type = 'zero', 0, live.total_size_of_stored_images) AS image_bytes,
        if(write_type = 'zero', 0, live.total_size_of_thumbnails) AS thumbnail_bytes,
        if(write_type = 'zero', 0, live.number_of_stored_adjuncts) AS adjuncts,
        if(write_type = 'zero', 0, live.total_size_of_stored_adjuncts) AS adjunct_bytes
    FROM (FROM customer_storage WHERE space_id IS NOT NULL) stored
    FULL JOIN ${fresh_space_totals} live USING (customer_id, space_id)
), customers AS (
    SELECT customer_id, sum(COLUMNS('images|adjuncts|_bytes'))::BIGINT FROM spaces GROUP BY ALL
), written AS (
    FROM spaces
    UNION ALL
    SELECT customer_id, NULL, stored, 'rollup', storage_policy, customers.* EXCLUDE (customer_id)
    FROM customer_storage stored JOIN customers USING (customer_id)
    WHERE space_id IS NULL
)
SELECT customer_id, space_id,
    policy AS storage_policy,
    images AS number_of_stored_images,
    image_bytes AS total_size_of_stored_images,
    thumbnail_bytes AS total_size_of_thumbnails,
    adjuncts AS number_of_stored_adjuncts,
    adjunct_bytes AS total_size_of_stored_adjuncts,
    TIMESTAMPTZ '2025-06-01 00:00:00+00' AS last_calculated,
    write_type,
    policy IS DISTINCT FROM old_row.storage_policy AS policy_changed,
    images IS DISTINCT FROM old_row.number_of_stored_images
        OR image_bytes IS DISTINCT FROM old_row.total_size_of_stored_images
        OR thumbnail_bytes IS DISTINCT FROM old_row.total_size_of_thumbnails
        OR adjuncts IS DISTINCT FROM old_row.number_of_stored_adjuncts
        OR adjunct_bytes IS DISTINCT FROM old_row.total_size_of_stored_adjuncts AS measure_changed
FROM written
UNION ALL BY NAME
SELECT * FROM customer_storage ANTI JOIN customers USING (customer_id)
