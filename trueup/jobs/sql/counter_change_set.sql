-- The counters that a recalculation inserts or gives another value.
SELECT counter_type, counter_scope, customer_id,
    if(stored.counter_type IS NULL, 'insert', 'update') AS write_type,
    stored.next_value AS old_value,
    recalculated.next_value AS new_value
FROM ${entity_counter_recalculation} recalculated
LEFT JOIN entity_counters stored USING (counter_type, counter_scope, customer_id)
WHERE old_value IS DISTINCT FROM new_value
