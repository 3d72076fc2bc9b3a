-- The last good line of every asset in the backup, typed.
WITH split AS (
    SELECT file_name, line_number,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM storage_export
    WHERE line_number <> 1
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}')
), unquoted AS (
    SELECT file_name, line_number,
        [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN fields] AS texts
    FROM split
), typed AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(t, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
                THEN TRY_CAST(regexp_extract(t, '[+-]?[0-9]+') AS BIGINT)
            END
            FOR t IN texts[2:6]
        ] AS numbers,
        timezone('UTC', try_strptime(texts[7], '%Y-%m-%d %H:%M:%S.%f+00')) AS last_checked
    FROM unquoted
)
SELECT texts[1] AS asset_id, numbers[1] AS customer_id, numbers[2] AS space_id,
    numbers[3] AS image_size, numbers[4] AS thumbnail_size, numbers[5] AS adjunct_size, last_checked
FROM typed
WHERE texts[1] IS NOT NULL
    AND list_count(numbers) = list_count(texts[2:6])
    AND texts[7] IS NOT DISTINCT FROM
        strftime(timezone('UTC', last_checked), '%Y-%m-%d %H:%M:%S.%f+00')
    AND starts_with(texts[7], '0000') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY file_name DESC, line_number DESC) = 1
