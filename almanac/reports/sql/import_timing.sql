-- uses: resolve_job_states
WITH spans AS (
    SELECT revision_id, started_at, ended_at,
           greatest(started_at, coalesce(ended_at, started_at + INTERVAL 900 SECOND)) AS stopped_at
    FROM import_jobs JOIN resolve_job_states USING (job_id)
), crowded AS (
    SELECT *, (SELECT count(*) FROM spans other WHERE other.revision_id = job.revision_id
               AND other.started_at <= job.started_at AND job.started_at < other.stopped_at) AS running
    FROM spans job
)
SELECT revision_id, count(*) AS n_jobs, count(*) - count(ended_at) AS n_unfinished,
       (epoch_us(max(stopped_at)) - epoch_us(min(started_at))) // 1000 AS wall_ms, max(running) AS peak_jobs,
       wall_ms >= 900000 AS over_time, peak_jobs > 10 AS over_limit
FROM crowded
GROUP BY revision_id
