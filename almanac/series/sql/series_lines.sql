-- uses: series_files
-- The non-empty data lines of every readable file.
WITH split AS (
    SELECT content_id, series_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM series_files WHERE series_id IS NOT NULL
), judged AS (
    SELECT *, regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2},(|\.|-?[0-9]{1,14}(\.[0-9]{1,4})?)')
              AND coalesce(year(try_cast(left(line, 10) AS DATE)) > 0, false) AS is_ok
    FROM split WHERE line_no > 1 AND line <> ''
)
SELECT content_id, line_no, if(is_ok, 'ok', 'malformed') AS status, series_id,
       CASE WHEN is_ok THEN try_cast(left(line, 10) AS DATE) END AS obs_date,
       CASE WHEN is_ok AND substr(line, 12) NOT IN ('', '.')
           THEN try_cast(substr(line, 12) AS DECIMAL(18, 4)) END AS value,
       CASE WHEN NOT is_ok THEN line END AS corrupt_record
FROM judged
