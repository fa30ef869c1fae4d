-- uses: monthly_values
SELECT a.dataset_name, a.month, count(*) AS n_series, sum(a.value) AS total,
       first(a.series_id ORDER BY a.value DESC, a.series_id) AS top_series_id, count(b.value) AS n_matched,
       (sum(a.value) FILTER (b.value IS NOT NULL))::DOUBLE / nullif(sum(b.value), 0) - 1 AS matched_growth
FROM monthly_values a
LEFT JOIN monthly_values b
  ON b.dataset_name = a.dataset_name AND b.series_id = a.series_id AND b.month = a.month - INTERVAL 1 MONTH
GROUP BY a.dataset_name, a.month
