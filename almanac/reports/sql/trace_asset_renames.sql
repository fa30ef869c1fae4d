-- uses: revision_steps, revision_diffs
WITH RECURSIVE moves AS (
    SELECT *, count(*) OVER (PARTITION BY revision_id, coalesce(old_etag, new_etag)) AS n_alike
    FROM revision_diffs WHERE change <> 'modified'
), continuations AS (
    SELECT a.revision_id, a.bucket, a.object_key, s.previous_revision_id, a.bucket AS old_bucket,
           a.object_key AS old_key
    FROM revision_steps s
    JOIN revision_assets a ON a.revision_id = s.revision_id
    JOIN revision_assets b ON b.revision_id = s.previous_revision_id AND b.bucket = a.bucket
        AND b.object_key = a.object_key
    UNION
    SELECT a.revision_id, a.bucket, a.object_key, a.previous_revision_id, b.bucket, b.object_key
    FROM moves a JOIN moves b ON b.revision_id = a.revision_id AND b.old_etag = a.new_etag
    WHERE a.n_alike = 2
), walk AS (
    SELECT DISTINCT dataset_name, bucket, object_key, bucket AS origin_bucket, object_key AS origin_key,
           revision_id AS origin_revision_id, 0::BIGINT AS n_renames, 1::BIGINT AS n_revisions
    FROM revision_steps JOIN revision_assets USING (revision_id) WHERE is_last
    UNION ALL
    SELECT w.dataset_name, w.bucket, w.object_key, c.old_bucket, c.old_key, c.previous_revision_id,
           w.n_renames + (c.old_bucket <> c.bucket OR c.old_key <> c.object_key)::INT, w.n_revisions + 1
    FROM walk w JOIN continuations c
      ON c.revision_id = w.origin_revision_id AND c.bucket = w.origin_bucket AND c.object_key = w.origin_key
)
SELECT * EXCLUDE (origin_bucket) FROM walk
QUALIFY n_revisions = max(n_revisions) OVER (PARTITION BY dataset_name, bucket, object_key)
