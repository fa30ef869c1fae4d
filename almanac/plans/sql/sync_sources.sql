-- uses: compared_payloads, refresh
SELECT dataset_name, asset_name, bucket, object_key, has_changes AS uploaded,
       if(has_changes, '"' || md5(content) || '"', stored_etag) AS etag
FROM compared_payloads
WHERE dataset_name IN (SELECT dataset_name FROM refresh WHERE n_written > 0)
