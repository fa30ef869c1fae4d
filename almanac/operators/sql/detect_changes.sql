-- uses: compared_payloads
SELECT dataset_name, asset_name, bucket, object_key, md5(content) AS md5, change_type, has_changes
FROM compared_payloads
