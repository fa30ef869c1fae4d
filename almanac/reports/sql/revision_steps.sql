-- Each finalized revision with the one before it.
SELECT dataset_name, revision_id, lag(revision_id) OVER in_order AS previous_revision_id,
       lead(revision_id) OVER in_order IS NULL AS is_last
FROM revisions
WHERE finalized
WINDOW in_order AS (PARTITION BY dataset_name ORDER BY created_at, revision_id)
