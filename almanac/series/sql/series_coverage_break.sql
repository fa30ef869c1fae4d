-- uses: archive_rows
WITH months AS (
    SELECT series_id, month,
           last(value ORDER BY released_on, obs_id) FILTER (released_on < DATE '2005-02-16') AS old_value,
           last(value ORDER BY obs_id) FILTER (released_on = DATE '2005-02-16') AS new_value
    FROM archive_rows GROUP BY series_id, month
)
SELECT series_id, count(*) AS n_months, min(month) AS first_month, max(month) AS last_month,
       sum(old_value) AS old_sum, sum(new_value) AS new_sum, new_sum::DOUBLE / nullif(old_sum, 0) AS link_factor
FROM months
WHERE old_value IS NOT NULL AND new_value IS NOT NULL
GROUP BY series_id
