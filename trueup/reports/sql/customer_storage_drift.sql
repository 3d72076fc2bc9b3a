-- The live spaces of the storage drift report.
FROM ${customer_storage_dry_run}
WHERE live_space_id IS NOT NULL
ORDER BY customer_id NULLS LAST, live_customer_id, space_id, live_space_id
