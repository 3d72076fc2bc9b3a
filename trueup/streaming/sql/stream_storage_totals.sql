-- The stored totals of each changed space, plus all its changes.
WITH entries AS (
    SELECT customer_id, space_id, number_of_stored_images, total_size_of_stored_images,
        total_size_of_thumbnails, total_size_of_stored_adjuncts, 0 AS changes_applied
    FROM customer_storage
    UNION ALL
    SELECT customer_id, space_id, net_images, net_bytes, net_thumbnails, net_adjuncts, 1
    FROM ${change_effects}
)
SELECT customer_id, space_id, sum(COLUMNS(* EXCLUDE (customer_id, space_id)))::BIGINT
FROM entries
WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
GROUP BY customer_id, space_id
HAVING sum(changes_applied) > 0
