-- uses: compared_payloads, series_files, file_observations
WITH files AS (
    SELECT content_id, series_id, coalesce(list(obs_date) FILTER (obs_date IS NOT NULL), []) AS dates
    FROM series_files LEFT JOIN file_observations USING (content_id) GROUP BY content_id, series_id
), judged AS (
    SELECT dataset_name, asset_name, len(p.dates) AS n_dates,
           coalesce(len(s.dates) - len(list_intersect(s.dates, p.dates)), 0) AS n_lost,
           CASE WHEN size = 0 THEN 'empty' WHEN p.series_id IS NULL THEN 'bad_file' WHEN n_dates = 0 THEN 'no_rows'
                WHEN p.series_id <> s.series_id THEN 'other_series' WHEN n_lost > 0 THEN 'shrunk'
                ELSE 'pass' END AS verdict
    FROM compared_payloads
    JOIN files p ON p.content_id = sha256(content)
    LEFT JOIN files s ON s.content_id = sha256(stored_content)
    WHERE has_changes
)
SELECT *, bool_or(verdict <> 'pass') OVER (PARTITION BY dataset_name) AS dataset_held FROM judged
