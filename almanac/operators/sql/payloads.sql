-- uses: distinct_downloads
-- Every asset and run, with its first successful try if it has one.
SELECT *, run_date = max(run_date) OVER (PARTITION BY dataset_name) AS is_latest
FROM (SELECT DISTINCT dataset_name, asset_name, run_date FROM downloads)
LEFT JOIN (
    SELECT * FROM distinct_downloads WHERE attempt BETWEEN 1 AND 5 AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_name, asset_name, run_date ORDER BY attempt, download_id) = 1
) USING (dataset_name, asset_name, run_date)
