-- uses: distinct_downloads
SELECT md5(content) AS md5, size, count(*) AS n_downloads, count(DISTINCT (dataset_name, asset_name)) AS n_assets,
       count(DISTINCT dataset_name) AS n_datasets,
       first(download_id ORDER BY fetched_at, download_id) AS first_download_id,
       size * (count(*) - 1) AS bytes_saved
FROM distinct_downloads
WHERE content IS NOT NULL
GROUP BY content, size
