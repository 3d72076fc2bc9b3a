-- Images per customer and space, null keys included.
SELECT customer_id, space_id, count(*) AS image_count FROM images GROUP BY ALL
