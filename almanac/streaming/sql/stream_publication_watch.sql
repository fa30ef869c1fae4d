SELECT r.revision_id, dataset_name, count(requested_at) AS n_requests,
       min(requested_at) FILTER (change_set_id <> '') AS published_at,
       CASE WHEN published_at IS NOT NULL THEN 'published' WHEN n_requests > 0 THEN 'refused'
           ELSE 'overdue' END AS status
FROM revisions r
LEFT JOIN (SELECT DISTINCT * FROM change_sets) c
  ON c.revision_id = r.revision_id AND requested_at BETWEEN created_at AND created_at + INTERVAL 900 SECOND
WHERE finalized AND product_id NOT IN ('', 'blank')
GROUP BY r.revision_id, dataset_name
