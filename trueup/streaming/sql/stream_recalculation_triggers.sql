-- The bursts of each space: changes that follow each other within half an hour.
WITH paused AS (
    SELECT customer_id, space_id, changed_at,
        epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER (
            PARTITION BY customer_id, space_id ORDER BY changed_at
        ) AS pause
    FROM ${change_effects}
    WHERE customer_id IS NOT NULL AND space_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 1800000000) OVER (
            PARTITION BY customer_id, space_id ORDER BY changed_at
        ) AS burst
    FROM paused
)
SELECT customer_id, space_id,
    min(changed_at) AS burst_start,
    max(changed_at) AS burst_end,
    count(*) AS changes,
    max(changed_at) + INTERVAL 30 MINUTES AS recalculate_at
FROM numbered
GROUP BY customer_id, space_id, burst
