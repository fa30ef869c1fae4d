-- The key of every asset that is listed or was downloaded.
SELECT dataset_name, asset_name,
       lower(replace(regexp_replace(asset_name || '.csv', '^[^/]*/', ''), ' ', '_')) AS object_name,
       dataset_name || '/dataset/' || object_name AS object_key,
       len(list_filter(
           string_split(object_key, '/'),
           lambda segment: segment IN ('', '.', '..') OR strlen(segment) > 255 OR contains(segment, chr(0))
       )) > 0 AS is_unsafe
FROM (SELECT dataset_name, coalesce(asset_name, dataset_name) AS asset_name FROM asset_sources
      UNION SELECT dataset_name, asset_name FROM downloads)
