-- uses: derive_object_keys
WITH expected AS (
    SELECT DISTINCT bucket, object_key FROM derive_object_keys JOIN dataset_catalog USING (dataset_name)
    WHERE bucket <> ''
), present AS (
    SELECT * FROM stored_objects WHERE contains(object_key, '/dataset/')
)
SELECT bucket, object_key, 'orphan' AS finding, size, modified_at
FROM present ANTI JOIN expected USING (bucket, object_key)
UNION ALL
SELECT bucket, object_key, 'missing', NULL, NULL FROM expected ANTI JOIN present USING (bucket, object_key)
