-- uses: asset_keys, current_sources
SELECT dataset_name, asset_name, object_name, object_key,
       CASE WHEN is_unsafe THEN 'unsafe'
            WHEN count(*) OVER (PARTITION BY dataset_name, object_key) > 1 THEN 'shared' END AS problem
FROM current_sources JOIN asset_keys USING (dataset_name, asset_name)
