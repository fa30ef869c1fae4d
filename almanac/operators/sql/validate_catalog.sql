SELECT dataset_name,
       CASE WHEN contains(data_set_arn, '/') THEN substr(data_set_arn, strpos(data_set_arn, '/') + 1) END
           AS data_set_id,
       list_filter([
           CASE WHEN dataset_name = '' THEN 'missing_name' END,
           CASE WHEN length(dataset_name) > 53 THEN 'name_too_long' END,
           CASE WHEN bucket IS NULL OR bucket = '' THEN 'missing_bucket' END,
           CASE WHEN data_set_arn IS NULL OR data_set_arn = '' THEN 'missing_arn' END,
           CASE WHEN data_set_arn <> '' AND data_set_id IS NULL THEN 'arn_without_id' END,
           CASE WHEN product_id IS NULL OR product_id = '' THEN 'missing_product_id' END,
           CASE WHEN length(product_name) > 72 THEN 'product_name_too_long' END
       ], lambda violation: violation IS NOT NULL) AS violations,
       len(violations) = 0 AS is_valid
FROM dataset_catalog
