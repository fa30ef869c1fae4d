-- uses: monthly_values
WITH grid AS (
    SELECT series_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM monthly_values GROUP BY series_id
)
SELECT g.series_id, g.month, CASE WHEN a.month = g.month THEN a.value END AS value, a.month < g.month AS is_filled,
       a.value AS carried,
       a.value::DOUBLE + (b.value::DECIMAL(19, 4) - a.value)::DOUBLE * date_diff('month', a.month, g.month)
           / greatest(date_diff('month', a.month, b.month), 1) AS interpolated
FROM grid g
ASOF JOIN monthly_values a ON a.series_id = g.series_id AND a.month <= g.month
ASOF JOIN monthly_values b ON b.series_id = g.series_id AND b.month >= g.month
