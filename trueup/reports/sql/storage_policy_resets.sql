-- The rows of live spaces whose policy is not the default.
SELECT customer_id, space_id, storage_policy, live.number_of_stored_images AS storage_rows
FROM customer_storage JOIN ${image_storage_totals} live USING (customer_id, space_id)
WHERE storage_policy IS DISTINCT FROM 'default'
