-- uses: resolve_job_states
SELECT revision_id, count(*) AS n_jobs, count(*) FILTER (state = 'COMPLETED') AS n_completed,
       count(*) FILTER (state = 'ERROR') AS n_failed,
       CASE WHEN n_failed > 0 THEN 'failed' WHEN n_completed = n_jobs THEN 'ready' ELSE 'waiting' END AS status,
       CASE status WHEN 'failed' THEN min(ended_at) FILTER (state = 'ERROR') WHEN 'ready' THEN max(ended_at) END
           AS decided_at
FROM import_jobs JOIN resolve_job_states USING (job_id)
GROUP BY revision_id
