-- uses: job_entries
WITH planned AS (
    SELECT revision_id, bucket, object_key, count(*) AS entries, min(job_id) AS job_id FROM job_entries GROUP BY ALL
)
SELECT revision_id, bucket, object_key, dataset_name,
       CASE WHEN etag IS NULL THEN 'not_imported' WHEN entries IS NULL THEN 'not_planned'
            WHEN entries > 1 THEN 'planned_twice' END AS finding,
       coalesce(entries, 0) AS times_planned, job_id
FROM (SELECT * FROM planned FULL JOIN (SELECT DISTINCT * FROM revision_assets) USING (revision_id, bucket, object_key))
JOIN revisions USING (revision_id)
WHERE finalized AND finding IS NOT NULL
