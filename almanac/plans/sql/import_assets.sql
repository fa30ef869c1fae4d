-- uses: job_entries
WITH looked_up AS (
    SELECT *, content IS NOT NULL AS found, bool_and(content IS NOT NULL) OVER (PARTITION BY job_id) AS completes
    FROM (SELECT DISTINCT * FROM job_entries) LEFT JOIN stored_objects USING (bucket, object_key)
    WHERE revision_id IN (SELECT revision_id FROM revisions WHERE finalized IS NOT TRUE)
)
SELECT job_id, bucket, object_key, revision_id, found, if(completes, 'COMPLETED', 'ERROR') AS job_state,
       CASE WHEN completes THEN '"' || md5(content) || '"' END AS etag,
       CASE WHEN completes THEN octet_length(content) END AS size
FROM looked_up
