-- The rows that a recalculation writes for emptied spaces.
SELECT * EXCLUDE (write_type, policy_changed, measure_changed)
FROM ${storage_outcome}
WHERE write_type = 'zero'
