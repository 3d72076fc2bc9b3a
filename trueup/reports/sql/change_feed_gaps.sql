-- The changes that do not follow from the state of their asset before them.
WITH history AS (
    SELECT asset_id, change_id, change_type,
        [old_sizes.image_size, old_sizes.thumbnail_size, old_sizes.adjunct_size] AS claimed,
        [new_sizes.image_size, new_sizes.thumbnail_size, new_sizes.adjunct_size] AS sizes
    FROM ${change_effects}
    UNION ALL
    SELECT asset_id, NULL, 'copy', NULL, [image_size, thumbnail_size, adjunct_size]
    FROM image_storage
), steps AS (
    SELECT *,
        lag(change_id) OVER in_order AS previous_change_id,
        lag(change_type, 1, 'delete') OVER in_order <> 'delete' AS existed,
        lag(sizes) OVER in_order AS previous_sizes
    FROM history
    WINDOW in_order AS (PARTITION BY asset_id ORDER BY change_id NULLS FIRST)
)
SELECT change_id, asset_id,
    CASE
        WHEN change_type = 'insert' AND existed THEN 'already_exists'
        WHEN change_type <> 'insert' AND NOT existed THEN 'not_there'
        WHEN change_type <> 'insert' AND claimed IS DISTINCT FROM previous_sizes THEN 'sizes_differ'
    END AS problem,
    previous_change_id
FROM steps
WHERE change_id IS NOT NULL AND problem IS NOT NULL
