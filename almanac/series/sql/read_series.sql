-- uses: payloads, series_files, series_lines
WITH latest AS (
    SELECT dataset_name, asset_name, sha256(content) AS content_id FROM payloads WHERE is_latest
)
SELECT * EXCLUDE (content_id) FROM latest JOIN series_lines USING (content_id)
UNION ALL
SELECT dataset_name, asset_name, 1, 'bad_file', NULL, NULL, NULL, NULL
FROM latest JOIN series_files USING (content_id) WHERE series_id IS NULL
