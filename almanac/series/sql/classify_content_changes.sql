-- uses: asset_versions, series_files, file_observations
WITH versions AS (
    SELECT dataset_name, asset_name, version_no, sha256(content) AS content_id FROM asset_versions
), pairs AS (
    SELECT dataset_name, asset_name, version_no, series_id AS new_series,
           lag(series_id) OVER (PARTITION BY dataset_name, asset_name ORDER BY version_no) AS old_series
    FROM versions JOIN series_files USING (content_id)
), dates AS (
    SELECT dataset_name, asset_name, version_no + age AS version_no, bool_or(age = 0) AS in_new,
           bool_or(age = 1) AS in_old,
           max(value) FILTER (age = 0) IS DISTINCT FROM max(value) FILTER (age = 1) AS differs
    FROM (SELECT *, unnest([0, 1]) AS age FROM versions) v JOIN file_observations USING (content_id)
    GROUP BY dataset_name, asset_name, v.version_no + age, obs_date
), compared AS (
    SELECT dataset_name, asset_name, version_no, old_series, new_series,
           old_series IS NOT NULL AND new_series IS NOT NULL AS is_readable,
           CASE WHEN is_readable THEN count(*) FILTER (NOT in_old) END AS n_added,
           CASE WHEN is_readable THEN count(*) FILTER (NOT in_new) END AS n_removed,
           CASE WHEN is_readable THEN count(*) FILTER (in_old AND in_new AND differs) END AS n_restated
    FROM pairs LEFT JOIN dates USING (dataset_name, asset_name, version_no)
    WHERE version_no > 1
    GROUP BY dataset_name, asset_name, version_no, old_series, new_series
)
SELECT dataset_name, asset_name, version_no,
       CASE WHEN NOT is_readable THEN 'unreadable' WHEN old_series <> new_series THEN 'series_renamed'
            WHEN n_removed > 0 THEN 'shrunk' WHEN n_restated > 0 THEN 'restated' WHEN n_added > 0 THEN 'appended'
            ELSE 'format_only' END AS kind,
       n_added, n_removed, n_restated
FROM compared
