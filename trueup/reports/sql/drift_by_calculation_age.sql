-- Drift by the time since a space row was last calculated.
WITH aged AS (
    SELECT *,
        (epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00') - epoch_us(last_calculated)) / 864e8 AS age
    FROM ${row_drift}
)
SELECT
    CASE
        WHEN age >= 90 THEN 'older'
        WHEN age >= 30 THEN 'quarter'
        WHEN age >= 7 THEN 'month'
        WHEN age IS NOT NULL THEN 'week'
        ELSE 'never'
    END AS age_band,
    count(*) AS space_rows,
    count(*) FILTER (drifted) AS drifted_rows,
    drifted_rows / space_rows AS drifted_share,
    sum(abs(size_delta))::BIGINT AS image_size_drift
FROM aged
GROUP BY age_band
