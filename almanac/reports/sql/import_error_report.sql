-- uses: resolve_job_states
WITH failures AS (
    SELECT job_id, ended_at, list_filter(errors, lambda message: message IS NOT NULL) AS messages
    FROM resolve_job_states WHERE state = 'ERROR'
)
SELECT coalesce(nullif(upper(trim(split_part(message, ':', 1), ' ')), ''), 'UNKNOWN') AS code, count(*) AS n_messages,
       count(DISTINCT job_id) AS n_jobs, count(DISTINCT revision_id) AS n_revisions,
       count(DISTINCT dataset_name) AS n_datasets, min(ended_at) AS first_at, max(ended_at) AS last_at
FROM (SELECT job_id, ended_at, unnest(if(len(messages) > 0, messages, [''])) AS message FROM failures)
LEFT JOIN import_jobs USING (job_id)
LEFT JOIN revisions USING (revision_id)
GROUP BY code
