-- The drift report of the counter job, in its order.
FROM ${entity_counter_dry_run} ORDER BY customer_id, counter_scope
