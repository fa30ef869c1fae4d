-- uses: refresh, validate_catalog
SELECT dataset_name, data_set_id, outcome, n_assets,
       outcome IN ('initial_revision', 'product_not_found', 'published') AS ready,
       outcome = 'initial_revision' AS needs_product
FROM refresh JOIN validate_catalog USING (dataset_name)
WHERE dataset_name NOT IN (SELECT dataset_name FROM revisions)
