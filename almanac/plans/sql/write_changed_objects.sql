-- uses: compared_payloads
WITH judged AS (
    SELECT *, CASE WHEN change_type = 'failed' THEN 'no_payload'
                   WHEN is_unsafe THEN 'unsafe_key'
                   WHEN count(*) OVER (PARTITION BY bucket, object_key) > 1 THEN 'shared_key' END AS error
    FROM compared_payloads
)
SELECT dataset_name, asset_name, bucket, object_key,
       CASE WHEN error IS NOT NULL THEN 'failed' WHEN has_changes THEN 'uploaded' ELSE 'skipped' END AS action,
       CASE action WHEN 'uploaded' THEN '"' || md5(content) || '"' WHEN 'skipped' THEN stored_etag END AS etag,
       CASE action WHEN 'uploaded' THEN size WHEN 'skipped' THEN stored_size END AS size,
       error
FROM judged
