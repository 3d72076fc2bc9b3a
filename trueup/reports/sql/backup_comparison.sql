-- The assets that differ between the backup and the storage facts of the customers that it covers.
WITH backup AS (FROM ${storage_export_load})
SELECT asset_id,
    CASE
        WHEN facts.asset_id IS NULL THEN 'only_backup'
        WHEN backup.asset_id IS NULL
            THEN if(facts.customer_id IN (SELECT customer_id FROM backup), 'only_table', NULL)
        WHEN facts.customer_id IS DISTINCT FROM backup.customer_id
            OR facts.space_id IS DISTINCT FROM backup.space_id
            OR facts.image_size IS DISTINCT FROM backup.image_size
            OR facts.thumbnail_size IS DISTINCT FROM backup.thumbnail_size
            OR facts.adjunct_size IS DISTINCT FROM backup.adjunct_size THEN 'changed'
    END AS difference,
    if(facts.asset_id IS NULL, backup.customer_id, facts.customer_id) AS customer_id,
    coalesce(facts.image_size, 0) - coalesce(backup.image_size, 0) AS image_size_delta
FROM backup FULL JOIN image_storage facts USING (asset_id)
WHERE difference IS NOT NULL
