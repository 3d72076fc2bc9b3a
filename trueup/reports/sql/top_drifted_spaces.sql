-- The hundred spaces whose stored image bytes are furthest off.
SELECT customer_id, space_id,
    row_number() OVER (ORDER BY abs(size_delta) DESC, customer_id, space_id)::INTEGER AS drift_rank,
    stored_bytes, live_bytes, size_delta AS delta,
    abs(size_delta) / sum(abs(size_delta)) OVER () AS drift_share
FROM ${space_drift}
WHERE size_delta <> 0
QUALIFY drift_rank <= 100
ORDER BY drift_rank
