-- Each customer's space rows added up, and whether all its total rows say the same.
WITH sums AS (
    SELECT customer_id, count(*) AS space_rows, sum(COLUMNS('^(number|total_size)_of_'))::BIGINT
    FROM customer_storage
    WHERE space_id IS NOT NULL
    GROUP BY customer_id
), totals AS (
    SELECT customer_id, count(*) AS copies,
        list(DISTINCT [coalesce(m, 0) FOR m IN measures]) AS variants
    FROM (SELECT *, [*COLUMNS('^(number|total_size)_of_')] AS measures FROM customer_storage)
    WHERE space_id IS NULL
    GROUP BY customer_id
)
SELECT summed.* EXCLUDE (measures),
    coalesce(copies, 0) AS total_rows,
    variants IS NOT DISTINCT FROM [[coalesce(m, 0) FOR m IN measures]] AS in_step
FROM (SELECT *, [*COLUMNS('^(number|total_size)_of_')] AS measures FROM sums) summed
LEFT JOIN totals USING (customer_id)
