-- How many rows break each assumption of the recalculations.
SELECT 'images' AS table_name, 'null_key' AS rule_name,
    count(*) FILTER (customer_id IS NULL OR space_id IS NULL) AS bad_rows, count(*) AS table_rows
FROM images
UNION ALL
SELECT 'image_storage', 'null_key',
    count(*) FILTER (customer_id IS NULL OR space_id IS NULL), count(*)
FROM image_storage
UNION ALL
SELECT 'image_storage', 'negative_size',
    count(*) FILTER (least(image_size, thumbnail_size, adjunct_size) < 0), count(*)
FROM image_storage
UNION ALL
SELECT 'adjuncts', 'unreadable_id',
    count(*) FILTER (origin_url <> '' AND id_space_id IS NULL), count(*)
FROM adjuncts LEFT JOIN ${asset_id_keys} USING (asset_id)
UNION ALL
SELECT 'adjuncts', 'repeated_row',
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM adjuncts)), count(*)
FROM adjuncts
UNION ALL
SELECT 'entity_counters', 'odd_space_scope',
    count(*) FILTER (
        counter_type = 'space-images'
        AND counter_scope IS DISTINCT FROM CAST(TRY_CAST(counter_scope AS BIGINT) AS VARCHAR)
    ),
    count(*)
FROM entity_counters
UNION ALL
SELECT 'entity_counters', 'unreadable_customer_scope',
    (SELECT count(*) FROM ${customer_counters} WHERE counted_customer_id IS NULL), count(*)
FROM entity_counters
UNION ALL
SELECT 'entity_counters', 'bad_value',
    count(*) FILTER (
        counter_type IN ('space-images', 'customer-images')
        AND (next_value IS NULL OR next_value < 0)
    ),
    count(*)
FROM entity_counters
UNION ALL
SELECT 'customer_storage', 'repeated_key',
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, space_id FROM customer_storage)),
    count(*)
FROM customer_storage
UNION ALL
SELECT 'customer_storage', 'negative_measure',
    count(*) FILTER (least(*COLUMNS('^(number|total_size)_of_')) < 0), count(*)
FROM customer_storage
