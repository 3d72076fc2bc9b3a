-- The emptied spaces of the storage drift report.
SELECT * EXCLUDE (live_customer_id, live_space_id)
FROM ${customer_storage_dry_run}
WHERE live_space_id IS NULL
