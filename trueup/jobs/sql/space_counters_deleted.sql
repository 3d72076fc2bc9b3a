-- The space counters that the cleanup removes from the table.
SELECT customer_id, counter_scope
FROM entity_counters
ANTI JOIN ${stale_counter_cleanup} USING (counter_type, counter_scope, customer_id)
WHERE counter_type = 'space-images'
