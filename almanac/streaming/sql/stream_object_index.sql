-- uses: distinct_downloads
WITH newest AS (
    SELECT * FROM distinct_downloads WHERE content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_name, asset_name ORDER BY fetched_at DESC, download_id DESC) = 1
)
SELECT dataset_name, asset_name, n.download_id, n.fetched_at, '"' || md5(n.content) || '"' AS etag, n.size,
       count(*) FILTER (n.download_id IS NULL OR (d.fetched_at, d.download_id) > (n.fetched_at, n.download_id))
           AS failures_since
FROM distinct_downloads d LEFT JOIN newest n USING (dataset_name, asset_name)
GROUP BY ALL
