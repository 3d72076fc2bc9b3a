-- How many rows of each kind the two recalculations find, insert and change.
WITH kinds (table_name, row_kind) AS (
    VALUES ('entity_counters', 'space'), ('entity_counters', 'customer'),
        ('entity_counters', 'other'), ('customer_storage', 'space'),
        ('customer_storage', 'customer')
), committed (table_name, row_kind, fate) AS (
    SELECT 'entity_counters',
        CASE counter_type
            WHEN 'space-images' THEN 'space' WHEN 'customer-images' THEN 'customer' ELSE 'other'
        END,
        coalesce(write_type, 'kept')
    FROM ${entity_counter_recalculation}
    LEFT JOIN ${counter_change_set} USING (counter_type, counter_scope, customer_id)
    UNION ALL
    SELECT 'customer_storage',
        if(space_id IS NULL, 'customer', 'space'),
        CASE
            WHEN write_type = 'insert' THEN 'insert' WHEN measure_changed THEN 'update' ELSE 'kept'
        END
    FROM ${storage_outcome}
)
SELECT table_name, row_kind,
    count(*) FILTER (fate <> 'insert') AS rows_before,
    count(*) FILTER (fate = 'insert') AS rows_inserted,
    count(*) FILTER (fate = 'update') AS rows_changed,
    count(fate) AS rows_after
FROM kinds LEFT JOIN committed USING (table_name, row_kind)
GROUP BY ALL
