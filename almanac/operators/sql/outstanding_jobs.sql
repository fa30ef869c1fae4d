-- uses: resolve_job_states, job_entries
SELECT job_id, revision_id, state,
       (SELECT count(DISTINCT (bucket, object_key)) FROM job_entries a WHERE a.job_id = j.job_id) AS n_assets,
       (SELECT max(observed_at) FROM job_events e WHERE e.job_id = j.job_id) AS last_seen_at
FROM import_jobs j JOIN resolve_job_states USING (job_id)
WHERE state <> 'COMPLETED'
