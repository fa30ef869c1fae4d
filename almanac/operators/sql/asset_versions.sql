-- uses: distinct_downloads
WITH snapshots AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER in_order AS starts_version
    FROM distinct_downloads WHERE content IS NOT NULL
    WINDOW in_order AS (PARTITION BY dataset_name, asset_name ORDER BY fetched_at, download_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_version)
                  OVER (PARTITION BY dataset_name, asset_name ORDER BY fetched_at, download_id) AS version_no
    FROM snapshots
)
SELECT dataset_name, asset_name, version_no, content, count(*) AS n_downloads, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY dataset_name, asset_name ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY dataset_name, asset_name, version_no, content
