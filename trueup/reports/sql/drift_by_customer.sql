-- Each customer's drift, with too high and too low kept apart.
SELECT customer_id,
    count(*) AS spaces,
    count(*) FILTER (count_delta <> 0 OR size_delta <> 0) AS drifted_spaces,
    sum(if(count_delta > 0, count_delta, 0))::BIGINT AS images_overstated,
    sum(if(count_delta < 0, -count_delta, 0))::BIGINT AS images_understated,
    sum(if(size_delta > 0, size_delta, 0))::BIGINT AS bytes_overstated,
    sum(if(size_delta < 0, -size_delta, 0))::BIGINT AS bytes_understated
FROM ${space_drift}
GROUP BY customer_id
