-- uses: payloads, valid_datasets, asset_keys, accepted_checksums
-- The latest payloads of valid datasets beside what the store holds under their keys.
SELECT p.dataset_name, p.asset_name, p.run_date, d.bucket, k.object_key, k.is_unsafe, p.content, p.size,
       s.etag AS stored_etag, s.size AS stored_size, s.content AS stored_content,
       CASE WHEN p.content IS NULL THEN 'failed'
            WHEN s.etag IS NULL THEN 'new'
            WHEN c.checksum IS NOT NULL THEN 'unchanged'
            ELSE 'modified' END AS change_type,
       change_type IN ('new', 'modified') AS has_changes
FROM payloads p
JOIN valid_datasets d ON d.dataset_name = p.dataset_name
JOIN asset_keys k ON k.dataset_name = p.dataset_name AND k.asset_name = p.asset_name
LEFT JOIN stored_objects s ON s.bucket = d.bucket AND s.object_key = k.object_key
LEFT JOIN accepted_checksums c ON c.content_id = sha256(p.content) AND c.checksum = s.etag[2:-2]
WHERE p.is_latest
