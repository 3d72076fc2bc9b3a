-- The rows that a recalculation writes for live spaces.
SELECT * EXCLUDE (policy_changed, measure_changed)
FROM ${storage_outcome}
WHERE write_type IN ('insert', 'update')
