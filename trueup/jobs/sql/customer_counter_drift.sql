-- The readable customer counters that differ from their images, or have none.
SELECT counter_scope, customer_id, counted_customer_id, next_value,
    (SELECT nullif(count(*), 0) FROM images WHERE images.customer_id = counted_customer_id)
        AS live_count,
    (SELECT nullif(count(*), 0) FROM images WHERE images.customer_id = counted_customer_id)
        - next_value AS delta,
    (
        SELECT sum(spaces.next_value)::BIGINT FROM entity_counters spaces
        WHERE spaces.counter_type = 'space-images' AND spaces.customer_id = counted_customer_id
    ) AS space_counter_sum
FROM ${customer_counters}
WHERE counted_customer_id IS NOT NULL AND delta IS DISTINCT FROM 0
