-- Every asset as its last change left it, deleted ones included.
WITH last_changes AS (
    FROM storage_changes
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY change_id DESC) = 1
)
SELECT merged.* EXCLUDE (last_checked), false AS is_deleted, change_id AS last_change_id
FROM ${storage_changes_merge} merged LEFT JOIN last_changes USING (asset_id)
UNION ALL
SELECT asset_id, customer_id, space_id, NULL, NULL, NULL, true, change_id
FROM last_changes
WHERE change_type = 'delete'
