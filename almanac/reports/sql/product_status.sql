-- uses: publication_times
WITH offered AS (
    SELECT * FROM revisions LEFT JOIN publication_times USING (revision_id)
    WHERE finalized AND product_id NOT IN ('', 'blank')
), counted AS (
    SELECT product_id,
           (SELECT count(*) FROM dataset_catalog c
            WHERE c.product_id = p.product_id AND c.product_id NOT IN ('', 'blank')) AS n_datasets,
           count(published_at) AS n_published, max(published_at) AS last_published_at,
           count(revision_id) FILTER (published_at IS NULL) AS n_waiting,
           min(created_at) FILTER (published_at IS NULL) AS waiting_since
    FROM products p LEFT JOIN offered USING (product_id)
    GROUP BY product_id
)
SELECT *, CASE WHEN n_waiting > 0 THEN 'behind' WHEN n_datasets = 0 THEN 'unused'
               WHEN n_published = 0 THEN 'empty' ELSE 'current' END AS status
FROM counted
