SELECT * REPLACE (coalesce(asset_name, dataset_name) AS asset_name)
FROM asset_sources
WHERE source_id IN (SELECT max(source_id) FROM asset_sources GROUP BY dataset_name, coalesce(asset_name, dataset_name))
