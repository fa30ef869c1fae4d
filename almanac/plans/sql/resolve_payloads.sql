-- uses: payloads, distinct_downloads
WITH last_tries AS (
    SELECT * FROM distinct_downloads WHERE attempt BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY dataset_name, asset_name, run_date ORDER BY attempt DESC, download_id DESC
    ) = 1
)
SELECT dataset_name, asset_name, run_date, coalesce(p.download_id, t.download_id) AS download_id,
       coalesce(p.attempt, t.attempt) AS attempt, p.content IS NULL AS failed, p.size,
       CASE WHEN p.content IS NULL THEN t.error END AS error
FROM payloads p LEFT JOIN last_tries t USING (dataset_name, asset_name, run_date)
