-- The counter table without its stale space counters.
SELECT counter_type, counter_scope, customer_id, next_value FROM entity_counters
EXCEPT
SELECT 'space-images', counter_scope, customer_id, 0 FROM ${space_counter_deletion_candidates}
