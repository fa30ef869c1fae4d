-- uses: revision_steps
WITH newer AS (
    SELECT DISTINCT revision_id, bucket, object_key, etag AS new_etag, size AS new_size FROM revision_assets
), older AS (
    SELECT DISTINCT s.revision_id, bucket, object_key, etag AS old_etag, size AS old_size
    FROM revision_steps s JOIN revision_assets a ON a.revision_id = s.previous_revision_id
)
SELECT revision_id, bucket, object_key, dataset_name, previous_revision_id,
       CASE WHEN old_etag IS NULL THEN 'added' WHEN new_etag IS NULL THEN 'removed' ELSE 'modified' END AS change,
       old_etag, new_etag, coalesce(new_size, 0) - coalesce(old_size, 0) AS size_delta
FROM (SELECT * FROM newer FULL JOIN older USING (revision_id, bucket, object_key))
JOIN revision_steps USING (revision_id)
WHERE old_etag IS DISTINCT FROM new_etag
