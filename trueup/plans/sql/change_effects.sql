-- Each change once, with its UTC date and what it adds to the measures of its space.
SELECT *,
    CAST(timezone('UTC', changed_at) AS DATE) AS change_date,
    CASE change_type WHEN 'insert' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END AS net_images,
    coalesce(new_sizes.image_size, 0) - coalesce(old_sizes.image_size, 0) AS net_bytes,
    coalesce(new_sizes.thumbnail_size, 0) - coalesce(old_sizes.thumbnail_size, 0) AS net_thumbnails,
    coalesce(new_sizes.adjunct_size, 0) - coalesce(old_sizes.adjunct_size, 0) AS net_adjuncts
FROM storage_changes
QUALIFY row_number() OVER (PARTITION BY change_id) = 1
