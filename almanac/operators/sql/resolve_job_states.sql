SELECT j.job_id, coalesce(e.state, 'PENDING') AS state, e.observed_at AS ended_at,
       CASE WHEN e.state = 'ERROR' THEN e.errors END AS errors,
       (SELECT count(DISTINCT seq) FROM job_events p WHERE p.job_id = j.job_id) AS n_polls
FROM (SELECT job_id FROM import_jobs UNION SELECT job_id FROM job_events) j
LEFT JOIN (
    SELECT * FROM job_events WHERE state IN ('COMPLETED', 'ERROR')
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY observed_at, seq) = 1
) e ON e.job_id = j.job_id
