-- uses: compared_payloads, summarize_changes
SELECT dataset_name, asset_name, bucket, object_key, change_type
FROM compared_payloads
WHERE dataset_name IN (SELECT dataset_name FROM summarize_changes WHERE needs_revision)
