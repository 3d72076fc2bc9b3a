-- The customer counters, with the customer that the scope names; null if it is unreadable.
SELECT *,
    CASE WHEN regexp_full_match(counter_scope, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN TRY_CAST(regexp_extract(counter_scope, '[+-]?[0-9]+') AS BIGINT)
    END AS counted_customer_id
FROM entity_counters
WHERE counter_type = 'customer-images'
