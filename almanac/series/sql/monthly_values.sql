-- uses: archive_rows
SELECT dataset_name, series_id, month, value FROM archive_rows
QUALIFY row_number() OVER (PARTITION BY series_id, month ORDER BY released_on DESC, obs_id DESC) = 1
    AND value IS NOT NULL
