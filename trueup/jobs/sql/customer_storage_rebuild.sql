-- A totals table from the facts alone: the live spaces, and a total row per customer.
SELECT customer_id, space_id, 'default' AS storage_policy,
    sum(COLUMNS('^(number|total_size)_of_'))::BIGINT,
    TIMESTAMPTZ '2025-06-01 00:00:00+00' AS last_calculated
FROM ${fresh_space_totals}
GROUP BY GROUPING SETS ((customer_id, space_id), (customer_id))
