-- The storage drift report, in its order.
FROM ${customer_storage_dry_run}
ORDER BY live_space_id IS NULL, customer_id NULLS LAST, live_customer_id, space_id, live_space_id
