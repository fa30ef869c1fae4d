-- uses: valid_datasets, derive_object_keys, accepted_checksums, product_outcomes
WITH baselines AS (
    SELECT dataset_name, revision_id FROM revisions WHERE finalized
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1
)
SELECT dataset_name, revision_id AS baseline_revision_id, count(*) AS n_assets,
       count(*) - count(c.checksum) AS n_behind, (count(*) + 99) // 100 AS n_jobs, product_outcome AS outcome
FROM valid_datasets
JOIN product_outcomes USING (dataset_name)
JOIN derive_object_keys USING (dataset_name)
JOIN stored_objects s USING (bucket, object_key)
LEFT JOIN baselines USING (dataset_name)
LEFT JOIN (SELECT DISTINCT * FROM revision_assets) a USING (revision_id, bucket, object_key)
LEFT JOIN accepted_checksums c ON c.content_id = sha256(s.content) AND c.checksum = a.etag[2:-2]
WHERE problem IS NULL
GROUP BY dataset_name, revision_id, product_outcome
HAVING n_behind > 0
