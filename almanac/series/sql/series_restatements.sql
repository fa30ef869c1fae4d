-- uses: archive_rows
WITH winners AS (
    SELECT * FROM archive_rows QUALIFY obs_id = max(obs_id) OVER (PARTITION BY series_id, month, released_on)
), months AS (
    SELECT series_id, month, first(value ORDER BY released_on) FILTER (value IS NOT NULL) AS earliest,
           last(value ORDER BY released_on) AS latest,
           CASE WHEN latest <> earliest THEN latest::DECIMAL(19, 4) - earliest END AS shift
    FROM winners GROUP BY series_id, month
)
SELECT series_id, count(*) AS n_months, count(*) - count(latest) AS n_withdrawn, count(shift) AS n_restated,
       avg(shift) AS mean_shift, avg(abs(shift)) AS mean_abs_shift,
       first(month ORDER BY abs(shift) DESC, month) FILTER (shift IS NOT NULL) AS largest_month
FROM months
WHERE earliest IS NOT NULL
GROUP BY series_id
