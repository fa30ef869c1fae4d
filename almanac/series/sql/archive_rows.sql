SELECT *, date_trunc('month', obs_date)::DATE AS month
FROM series_history
WHERE obs_date IS NOT NULL AND corrupt_record IS NULL
