-- uses: series_lines
-- The value of each date in each file; the last line of a repeated date counts.
SELECT content_id, obs_date, last(value ORDER BY line_no) AS value FROM series_lines WHERE status = 'ok' GROUP BY ALL
