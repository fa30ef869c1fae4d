-- uses: distinct_downloads, series_files, file_observations
WITH newest AS (
    SELECT series_id, content_id, download_id
    FROM distinct_downloads JOIN series_files ON content_id = sha256(content)
    WHERE content_id IN (SELECT content_id FROM file_observations)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, download_id DESC) = 1
)
SELECT series_id, obs_date, value, download_id FROM newest JOIN file_observations USING (content_id)
