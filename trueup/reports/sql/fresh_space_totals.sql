-- The five true measures of every space that has a measured asset.
SELECT customer_id, space_id,
    number_of_stored_images, total_size_of_stored_images, total_size_of_thumbnails,
    coalesce(hosted_adjuncts, 0) AS number_of_stored_adjuncts, total_size_of_stored_adjuncts
FROM ${image_storage_totals} LEFT JOIN ${hosted_adjunct_counts} USING (customer_id, space_id)
