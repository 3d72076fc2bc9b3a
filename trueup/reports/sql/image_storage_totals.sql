-- The four measures of every space that the storage facts give.
SELECT customer_id, space_id,
    count(*) AS number_of_stored_images,
    sum(image_size)::BIGINT AS total_size_of_stored_images,
    sum(thumbnail_size)::BIGINT AS total_size_of_thumbnails,
    sum(adjunct_size)::BIGINT AS total_size_of_stored_adjuncts
FROM image_storage
WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
GROUP BY ALL
