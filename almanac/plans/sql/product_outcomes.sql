-- How the run of each dataset ends if it makes a revision.
SELECT dataset_name,
       CASE WHEN product_id = 'blank' THEN 'initial_revision'
            WHEN product_id IN (SELECT product_id FROM products) THEN 'published'
            ELSE 'product_not_found' END AS product_outcome
FROM dataset_catalog
