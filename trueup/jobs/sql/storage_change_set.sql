-- The rows that a recalculation inserts, or in which it changes the policy or a measure.
SELECT write_type, * EXCLUDE (write_type, last_calculated, policy_changed, measure_changed)
FROM ${storage_outcome}
WHERE write_type = 'insert' OR policy_changed OR measure_changed
