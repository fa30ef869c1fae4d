WITH abandoned AS (
    SELECT r.revision_id, r.dataset_name,
           first(later.revision_id ORDER BY later.created_at, later.revision_id) AS superseded_by
    FROM revisions r JOIN revisions later ON later.dataset_name = r.dataset_name AND later.created_at > r.created_at
    WHERE r.finalized IS NOT TRUE AND later.finalized
    GROUP BY r.revision_id, r.dataset_name
), copies AS (
    SELECT DISTINCT * FROM revision_assets
)
SELECT *,
       (SELECT count(*) FROM import_jobs j WHERE j.revision_id = r.revision_id) AS n_jobs,
       (SELECT count(DISTINCT (job_id, seq)) FROM import_jobs j JOIN job_events USING (job_id)
        WHERE j.revision_id = r.revision_id) AS n_events,
       (SELECT count(*) FROM copies a WHERE a.revision_id = r.revision_id) AS n_assets,
       (SELECT coalesce(sum(size), 0)::BIGINT FROM copies a WHERE a.revision_id = r.revision_id) AS bytes_freed
FROM abandoned r
