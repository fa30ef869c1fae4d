-- uses: monthly_values
SELECT a.series_id, a.month, a.value, a.value::DOUBLE / nullif(b.value, 0) - 1 AS monthly_growth,
       a.value::DOUBLE / nullif(c.value, 0) - 1 AS yearly_growth,
       CASE WHEN count(*) OVER last_year = 12 THEN avg(a.value) OVER last_year END AS mean_12
FROM monthly_values a
LEFT JOIN monthly_values b ON b.series_id = a.series_id AND b.month = a.month - INTERVAL 1 MONTH
LEFT JOIN monthly_values c ON c.series_id = a.series_id AND c.month = a.month - INTERVAL 12 MONTH
WINDOW last_year AS (PARTITION BY a.series_id ORDER BY a.month RANGE INTERVAL 11 MONTH PRECEDING)
