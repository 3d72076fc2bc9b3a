-- The counters once all images have arrived. Only customers with a streamed space are summed.
WITH untouched AS (
    SELECT counter_type, counter_scope, customer_id, next_value
    FROM ${customer_counters}
    WHERE NOT EXISTS (
        FROM images WHERE images.customer_id = counted_customer_id AND space_id IS NOT NULL
    )
)
FROM untouched
UNION ALL
FROM ${entity_counter_recalculation}
ANTI JOIN untouched USING (counter_type, counter_scope, customer_id)
