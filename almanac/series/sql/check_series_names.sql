-- uses: payloads, series_files, current_sources
SELECT dataset_name, asset_name, s.series_id AS documented_id, f.series_id AS delivered_id,
       CASE WHEN content IS NULL THEN 'not_delivered'
            WHEN f.series_id IS NULL THEN 'bad_file'
            WHEN s.series_id IS NULL THEN 'undocumented'
            WHEN f.series_id = s.series_id THEN 'matches'
            WHEN lower(f.series_id) = lower(s.series_id) THEN 'case_differs'
            ELSE 'other_series' END AS verdict
FROM current_sources s
LEFT JOIN (SELECT * FROM payloads WHERE is_latest) USING (dataset_name, asset_name)
LEFT JOIN series_files f ON content_id = sha256(content)
