-- uses: monthly_values
-- The newest month of each series that is long enough to forecast.
SELECT series_id, max(month) AS month, list(value ORDER BY month)[-1] AS actual,
       list(value ORDER BY month)[-2] AS previous
FROM monthly_values
GROUP BY series_id
HAVING count(*) >= 24
