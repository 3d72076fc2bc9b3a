-- The space counters that stand at zero and have no images.
SELECT customer_id, counter_scope
FROM entity_counters
WHERE counter_type = 'space-images' AND next_value = 0
EXCEPT
SELECT customer_id, CAST(space_id AS VARCHAR) FROM images
ORDER BY ALL
