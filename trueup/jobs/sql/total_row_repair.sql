-- The totals table with exactly one total row per customer.
WITH spaces AS (FROM customer_storage WHERE space_id IS NOT NULL), sums AS (
    SELECT customer_id, sum(COLUMNS('^(number|total_size)_of_'))::BIGINT
    FROM spaces
    GROUP BY customer_id
    UNION ALL
    SELECT DISTINCT customer_id, 0, 0, 0, 0, 0
    FROM customer_storage ANTI JOIN spaces USING (customer_id)
), policies AS (
    SELECT customer_id, storage_policy
    FROM customer_storage
    WHERE space_id IS NULL AND storage_policy IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY last_calculated DESC NULLS LAST, storage_policy DESC
    ) = 1
)
FROM spaces
UNION ALL BY NAME
SELECT sums.*, coalesce(storage_policy, 'default') AS storage_policy,
    TIMESTAMPTZ '2025-06-01 00:00:00+00' AS last_calculated
FROM sums LEFT JOIN policies USING (customer_id)
