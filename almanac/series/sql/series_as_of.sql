-- uses: archive_rows
SELECT series_id, month, last(value ORDER BY released_on, obs_id) AS value, max(released_on) AS released_on,
       count(DISTINCT released_on) AS n_releases
FROM archive_rows
WHERE released_on <= DATE '2023-06-30'
GROUP BY series_id, month
