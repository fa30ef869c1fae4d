-- uses: newest_revisions
SELECT dataset_name, revision_id, created_at, coalesce(finalized, false) AS is_finalized
FROM dataset_catalog LEFT JOIN newest_revisions USING (dataset_name)
