-- The totals table after a recalculation.
SELECT * EXCLUDE (write_type, policy_changed, measure_changed) FROM ${storage_outcome}
