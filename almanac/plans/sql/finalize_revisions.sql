-- uses: resolve_job_states, job_entries
WITH counted AS (
    SELECT r.revision_id, r.dataset_name, r.created_at, r.comment AS old_comment, count(job_id) AS n_jobs,
           count(*) FILTER (state = 'COMPLETED') AS n_completed,
           count(*) FILTER (state = 'ERROR') AS n_failed,
           count(*) FILTER (state = 'PENDING') AS n_pending,
           (SELECT count(DISTINCT (bucket, object_key)) FROM job_entries a WHERE a.revision_id = r.revision_id)
               AS n_planned,
           (SELECT count(DISTINCT (bucket, object_key)) FROM revision_assets a WHERE a.revision_id = r.revision_id)
               AS n_imported
    FROM revisions r LEFT JOIN import_jobs USING (revision_id) LEFT JOIN resolve_job_states USING (job_id)
    WHERE r.finalized IS NOT TRUE
    GROUP BY r.revision_id, r.dataset_name, r.created_at, r.comment
)
SELECT * EXCLUDE (created_at, old_comment),
       n_jobs > 0 AND n_completed = n_jobs AND n_imported = n_planned AS finalized,
       if(finalized, 'Revision Updates v' || timezone('UTC', created_at)::DATE, old_comment) AS comment
FROM counted
