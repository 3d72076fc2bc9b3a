-- The five drift metrics of the storage job.
WITH report AS (FROM ${customer_storage_dry_run}), metrics (metric_name, metric_unit, total) AS (
    SELECT 'SpaceImageSizeDelta', 'Bytes', sum(abs(image_size_delta)) FROM report
    UNION ALL
    SELECT 'SpaceImageNumberDelta', 'Count', sum(abs(image_count_delta)) FROM report
    UNION ALL
    SELECT 'SpaceThumbnailSizeDelta', 'Bytes', sum(abs(thumbnail_size_delta)) FROM report
    UNION ALL
    SELECT 'SpaceAdjunctSizeDelta', 'Bytes', sum(abs(adjunct_size_delta)) FROM report
    UNION ALL
    SELECT 'SpaceAdjunctNumberDelta', 'Count', sum(abs(adjunct_count_delta)) FROM report
)
SELECT metric_name, metric_unit, coalesce(total, 0)::BIGINT AS metric_value,
    'assets' AS database_name, '1.0' AS app_version,
    'customer_storage_recalculator' AS recalculator_name
FROM metrics
