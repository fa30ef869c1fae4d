-- uses: validate_catalog
SELECT dataset_catalog.* FROM dataset_catalog JOIN validate_catalog USING (dataset_name) WHERE is_valid
