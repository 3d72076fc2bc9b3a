-- The counter table without its stale customer counters.
SELECT counter_type, counter_scope, customer_id, next_value FROM entity_counters
EXCEPT
SELECT 'customer-images', counter_scope, customer_id, 0 FROM ${customer_counter_deletion_candidates}
