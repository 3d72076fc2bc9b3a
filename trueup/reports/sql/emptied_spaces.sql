-- The stored spaces without a measured asset.
SELECT * EXCLUDE (storage_policy),
    (
        number_of_stored_images <> 0 OR total_size_of_stored_images <> 0
        OR total_size_of_thumbnails <> 0
        OR number_of_stored_adjuncts <> 0 OR total_size_of_stored_adjuncts <> 0
    ) IS TRUE AS holds_totals
FROM customer_storage ANTI JOIN image_storage USING (customer_id, space_id)
WHERE space_id IS NOT NULL
