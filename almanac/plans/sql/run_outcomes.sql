-- uses: payloads, valid_datasets, resolve_job_states, publication_times
WITH runs AS (
    SELECT dataset_name, run_date, bool_or(content IS NULL) AS any_failed
    FROM payloads WHERE run_date < DATE '2024-04-01' GROUP BY dataset_name, run_date
), of_day AS (
    SELECT *, timezone('UTC', created_at)::DATE AS run_date FROM revisions
    QUALIFY row_number() OVER (PARTITION BY dataset_name, run_date ORDER BY created_at DESC, revision_id DESC) = 1
), jobs AS (
    SELECT * FROM import_jobs JOIN resolve_job_states USING (job_id)
), judged AS (
    SELECT dataset_name, run_date, revision_id,
           CASE WHEN dataset_name NOT IN (SELECT dataset_name FROM valid_datasets) THEN 'invalid_config'
                WHEN any_failed THEN 'fetch_failed'
                WHEN revision_id IS NULL THEN 'up_to_date'
                WHEN revision_id IN (SELECT revision_id FROM jobs WHERE state = 'ERROR') THEN 'import_failed'
                WHEN revision_id IN (SELECT revision_id FROM jobs WHERE state = 'PENDING') THEN 'import_pending'
                WHEN finalized IS NOT TRUE THEN 'finalize_failed'
                WHEN product_id IS NULL OR product_id IN ('', 'blank') THEN 'initial_revision'
                WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'product_not_found'
                WHEN revision_id NOT IN (SELECT revision_id FROM publication_times) THEN 'publish_failed'
                ELSE 'published' END AS outcome
    FROM runs LEFT JOIN of_day USING (dataset_name, run_date)
)
SELECT *, CASE WHEN outcome IN ('up_to_date', 'published') THEN 200
               WHEN outcome IN ('finalize_failed', 'publish_failed') THEN 500 END AS status_code
FROM judged
