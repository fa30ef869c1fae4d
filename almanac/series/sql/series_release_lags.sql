-- uses: archive_rows
WITH months AS (
    SELECT series_id, month, min(released_on) AS first_released_on, first_released_on - last_day(month) AS lag
    FROM archive_rows WHERE value IS NOT NULL GROUP BY series_id, month
), news AS (
    SELECT * FROM months QUALIFY first_released_on > min(first_released_on) OVER (PARTITION BY series_id)
)
SELECT series_id, count(*) AS n_months, min(lag)::INT AS min_lag_days,
       list_sort(list(lag))[(count(*) + 1) // 2]::INT AS median_lag_days, max(lag)::INT AS max_lag_days,
       max(month) AS last_month, last_day(last_month + INTERVAL 1 MONTH) + median_lag_days AS next_due
FROM news
GROUP BY series_id
