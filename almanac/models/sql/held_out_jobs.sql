-- uses: resolve_job_states, job_entries
-- The jobs from March 2024 on that completed within the time limit.
SELECT job_id, count(object_key) AS n_assets, coalesce(sum(size), 0)::BIGINT AS n_bytes,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1000000 AS actual_seconds
FROM import_jobs
JOIN resolve_job_states USING (job_id)
LEFT JOIN (SELECT DISTINCT * FROM job_entries) USING (job_id, revision_id)
LEFT JOIN (SELECT DISTINCT * FROM revision_assets) USING (revision_id, bucket, object_key)
WHERE state = 'COMPLETED' AND started_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND actual_seconds BETWEEN 0 AND 900
GROUP BY job_id, started_at, ended_at
