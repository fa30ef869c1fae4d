-- uses: monthly_values
SELECT a.series_id, a.month, a.value, (a.value::DECIMAL(19, 4) - b.value)::DECIMAL(19, 4) AS change
FROM monthly_values a JOIN monthly_values b ON b.series_id = a.series_id AND b.month = a.month - INTERVAL 1 MONTH
