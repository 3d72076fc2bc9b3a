-- Spaces grouped by which of their measures are too high, too low or right.
WITH stored AS (
    SELECT customer_id, space_id, sum(COLUMNS('^(number|total_size)_of_'))
    FROM customer_storage
    WHERE space_id IS NOT NULL
    GROUP BY customer_id, space_id
), compared AS (
    SELECT customer_id, [
        coalesce(stored.number_of_stored_images, 0)
            - coalesce(live.number_of_stored_images, 0),
        coalesce(stored.total_size_of_stored_images, 0)
            - coalesce(live.total_size_of_stored_images, 0),
        coalesce(stored.total_size_of_thumbnails, 0)
            - coalesce(live.total_size_of_thumbnails, 0),
        coalesce(stored.number_of_stored_adjuncts, 0)
            - coalesce(live.number_of_stored_adjuncts, 0),
        coalesce(stored.total_size_of_stored_adjuncts, 0)
            - coalesce(live.total_size_of_stored_adjuncts, 0)
    ] AS deltas
    FROM stored FULL JOIN ${fresh_space_totals} live USING (customer_id, space_id)
)
SELECT array_to_string([if(d > 0, '+', if(d < 0, '-', '=')) FOR d IN deltas], '') AS signature,
    count(*) AS spaces,
    count(DISTINCT customer_id) AS customers,
    sum(abs(deltas[2]))::BIGINT AS image_size_drift
FROM compared
GROUP BY signature
