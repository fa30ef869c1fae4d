-- uses: payloads, series_files, read_series, current_sources
WITH files AS (
    SELECT dataset_name, asset_name, f.series_id, coalesce(first_month, DATE '1960-01-01') AS expected_start
    FROM payloads JOIN series_files f ON content_id = sha256(content)
    LEFT JOIN current_sources USING (dataset_name, asset_name)
    WHERE is_latest AND f.series_id IS NOT NULL
), lines AS (
    SELECT * EXCLUDE (series_id), date_trunc('month', obs_date) AS month,
           count(obs_date) OVER (PARTITION BY dataset_name, asset_name, month) AS n_in_month
    FROM read_series
)
SELECT dataset_name, asset_name, series_id, expected_start, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) FILTER (status = 'ok') AS n_rows,
       coalesce(date_diff('month', min(month), max(month)) + 1 - count(DISTINCT month), 0) AS missing_months,
       count(DISTINCT month) FILTER (n_in_month > 1) AS repeated_months,
       count(*) FILTER (day(obs_date) > 1) AS n_off_day,
       count(*) FILTER (status = 'ok' AND value IS NULL) AS n_null,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       coalesce(first_date = expected_start, false)
           AND greatest(missing_months, repeated_months, n_off_day, n_null, n_malformed) = 0 AS passes
FROM files LEFT JOIN lines USING (dataset_name, asset_name)
GROUP BY dataset_name, asset_name, series_id, expected_start
