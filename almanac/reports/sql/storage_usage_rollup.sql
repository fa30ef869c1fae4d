WITH sizes AS (
    SELECT bucket, object_key, size, 'live' AS kind FROM stored_objects
    UNION ALL SELECT bucket, object_key, size, 'snapshot' FROM (SELECT DISTINCT * FROM revision_assets)
    UNION ALL SELECT bucket, object_key, size, 'version'
    FROM (SELECT DISTINCT * EXCLUDE (revision_id) FROM revision_assets)
), owned AS (
    SELECT *, if(contains(object_key, '/dataset/'), split_part(object_key, '/dataset/', 1), '(other)') AS owner
    FROM sizes
)
SELECT CASE WHEN grouping(bucket) = 1 THEN 'total' WHEN grouping(owner) = 1 THEN 'bucket' ELSE 'dataset' END AS level,
       bucket, owner,
       count(*) FILTER (kind = 'live') AS live_objects,
       coalesce(sum(size) FILTER (kind = 'live'), 0)::BIGINT AS live_bytes,
       count(*) FILTER (kind = 'snapshot') AS snapshot_objects,
       coalesce(sum(size) FILTER (kind = 'snapshot'), 0)::BIGINT AS snapshot_bytes,
       snapshot_bytes - coalesce(sum(size) FILTER (kind = 'version'), 0)::BIGINT AS repeated_bytes
FROM owned
GROUP BY ROLLUP (bucket, owner)
