-- The storage facts after the last change of every asset.
SELECT asset_id, customer_id, space_id, image_size, thumbnail_size, adjunct_size, last_checked
FROM image_storage ANTI JOIN storage_changes USING (asset_id)
UNION ALL
SELECT asset_id, customer_id, space_id,
    new_sizes.image_size, new_sizes.thumbnail_size, new_sizes.adjunct_size, changed_at
FROM storage_changes
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY change_id DESC) = 1
    AND change_type <> 'delete'
