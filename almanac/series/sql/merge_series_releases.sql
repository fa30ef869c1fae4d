-- uses: archive_rows, read_series, payloads
WITH target AS (
    SELECT series_id, month, last(value ORDER BY released_on, obs_id) AS old_value, true AS in_target
    FROM archive_rows GROUP BY series_id, month
), delivered AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS month,
           last(value ORDER BY fetched_at, download_id, line_no) AS new_value, true AS in_source
    FROM read_series JOIN payloads USING (dataset_name, asset_name)
    WHERE is_latest AND status = 'ok'
    GROUP BY series_id, month
)
SELECT series_id, month, if(in_source, new_value, old_value) AS value, old_value,
       CASE WHEN in_target IS NULL THEN 'inserted' WHEN in_source IS NULL THEN 'kept'
            WHEN new_value IS NOT DISTINCT FROM old_value THEN 'unchanged' ELSE 'updated' END AS action
FROM target FULL JOIN delivered USING (series_id, month)
