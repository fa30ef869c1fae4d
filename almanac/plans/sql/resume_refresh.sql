-- uses: newest_revisions, outstanding_jobs, import_assets, job_entries, publication_times
WITH redone AS (
    SELECT job_id, revision_id FROM outstanding_jobs JOIN newest_revisions USING (revision_id)
    WHERE finalized IS NOT TRUE
), attempts AS (
    SELECT * FROM import_assets WHERE job_id IN (SELECT job_id FROM redone)
), afterwards AS (
    SELECT revision_id, bucket, object_key FROM revision_assets
    UNION SELECT revision_id, bucket, object_key FROM attempts WHERE job_state = 'COMPLETED'
), counted AS (
    SELECT *,
           (SELECT count(*) FROM redone j WHERE j.revision_id = r.revision_id) AS n_redone,
           (SELECT count(*) FROM afterwards a WHERE a.revision_id = r.revision_id) AS n_assets,
           (SELECT count(DISTINCT (bucket, object_key)) FROM job_entries a WHERE a.revision_id = r.revision_id)
               AS n_planned,
           revision_id IN (SELECT revision_id FROM import_jobs) AS has_job
    FROM newest_revisions r
)
SELECT dataset_name, revision_id, n_redone, n_assets,
       CASE WHEN revision_id IN (SELECT revision_id FROM attempts WHERE job_state = 'ERROR') THEN 'import_failed'
            WHEN finalized IS NOT TRUE AND NOT (has_job AND n_assets = n_planned) THEN 'finalize_failed'
            WHEN revision_id IN (SELECT revision_id FROM publication_times) THEN 'already_published'
            WHEN product_id IS NULL OR product_id IN ('', 'blank') THEN 'initial_revision'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'product_not_found'
            ELSE 'published' END AS outcome
FROM counted
