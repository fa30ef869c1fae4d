-- uses: resolve_payloads
WITH runs AS (
    SELECT *, lead(run_date) OVER in_order AS next_run, count(*) FILTER (NOT failed) OVER in_order AS streak
    FROM resolve_payloads
    WINDOW in_order AS (PARTITION BY dataset_name, asset_name ORDER BY run_date)
)
SELECT dataset_name, asset_name, min(run_date) AS first_run_date, max(run_date) AS last_run_date, count(*) AS n_runs,
       last(next_run ORDER BY run_date) AS recovered_on, last(error ORDER BY run_date) AS last_error
FROM runs
WHERE failed
GROUP BY dataset_name, asset_name, streak
