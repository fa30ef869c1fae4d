-- uses: publication_times
WITH current_revisions AS (
    SELECT * FROM revisions JOIN publication_times USING (revision_id)
    WHERE finalized AND published_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1
)
SELECT DISTINCT dataset_name, bucket, object_key, revision_id, product_id, published_at, etag, size
FROM current_revisions JOIN revision_assets USING (revision_id)
