-- uses: archive_rows, payloads, series_lines
WITH delivered AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS month, run_date AS released_on, dataset_name, value
    FROM payloads JOIN series_lines ON content_id = sha256(content)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY series_id, month, run_date ORDER BY fetched_at DESC, download_id DESC, line_no DESC
    ) = 1
), timeline AS (
    SELECT *, lag(value) OVER in_order AS old_value, row_number() OVER in_order = 1 AS is_first
    FROM (FROM delivered UNION ALL BY NAME SELECT series_id, month, released_on, value, obs_id FROM archive_rows)
    WINDOW in_order AS (PARTITION BY series_id, month ORDER BY released_on, obs_id NULLS LAST)
)
SELECT series_id, month, released_on, dataset_name, value, old_value,
       CASE WHEN is_first THEN 'new' WHEN value IS NULL THEN 'withdrawn' ELSE 'restated' END AS kind
FROM timeline
WHERE obs_id IS NULL AND (is_first OR value IS DISTINCT FROM old_value)
