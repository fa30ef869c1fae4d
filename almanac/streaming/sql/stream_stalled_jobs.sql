WITH polls AS (
    SELECT *, min(observed_at) OVER (PARTITION BY job_id) + INTERVAL 900 SECOND AS deadline
    FROM (SELECT DISTINCT * FROM job_events)
)
SELECT job_id, deadline, count(*) FILTER (observed_at <= deadline) AS n_polls,
       last(state ORDER BY observed_at, seq) FILTER (observed_at <= deadline) AS last_state,
       min(observed_at) FILTER (state IN ('COMPLETED', 'ERROR')) AS ended_at
FROM polls
WHERE deadline < (SELECT max(observed_at) FROM job_events)
GROUP BY job_id, deadline
HAVING ended_at IS NULL OR ended_at > deadline
