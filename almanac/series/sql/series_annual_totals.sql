-- uses: monthly_values
WITH years AS (
    SELECT series_id, year(month)::INT AS year, count(*) AS n_months, count(*) = 12 AS complete,
           avg(value) * 1000 AS units
    FROM monthly_values GROUP BY ALL
)
SELECT a.*, CASE WHEN a.complete AND b.complete THEN a.units / nullif(b.units, 0) - 1 END AS growth
FROM years a LEFT JOIN years b ON b.series_id = a.series_id AND b.year = a.year - 1
