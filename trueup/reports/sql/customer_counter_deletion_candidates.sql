-- The readable customer counters that stand at zero and have no images.
SELECT counter_scope, customer_id, counted_customer_id
FROM ${customer_counters}
WHERE next_value = 0
    AND counted_customer_id IS NOT NULL
    AND NOT EXISTS (FROM images WHERE images.customer_id = counted_customer_id)
ORDER BY counted_customer_id, counter_scope, customer_id
